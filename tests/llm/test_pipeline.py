"""The corpus pipeline from documents to packed sequences; the documents are made up."""

import random

import corpus_pipeline
from shipstats.llm import simhash

def story(seed, sentences=12):
    """Sentences of invented words."""
    rng = random.Random(seed)

    def word():
        return "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))

    return "\n".join(" ".join(word() for _ in range(rng.randint(6, 14))).capitalize() + "." for _ in range(sentences))


def table(spark, folder, texts):
    """Documents with columns that the stages use names of themselves."""
    rows = [(k, t, "en", "made-up", len(t or ""), f"kept {k}", k, -1.0) for k, t in texts]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string, n_lines long, p_good double").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages_keep_good_documents_and_their_columns(spark, scratch):
    texts = [(k, story(k)) for k in range(30)]
    texts += [(100, story(3)), (101, None), (102, ""), (103, "# $ % # $ % " * 40), (104, story(50) + "\npassword = hunter2hunter2")]
    docs = spark.read.parquet(f"{table(spark, scratch, texts)}/documents.parquet")
    kept = docs
    for name, apply in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stage(apply(spark, kept, scratch), "test-stage")
        assert kept.schema.names == docs.schema.names and [f.dataType for f in kept.schema] == [f.dataType for f in docs.schema], name
    rows = {r.doc_id: r for r in kept.collect()}
    assert not {100, 101, 102, 103} & set(rows) and 104 in rows
    assert "hunter2" not in rows[104].text and "[secret]" in rows[104].text
    assert all((r.kept, r.n_lines, r.p_good, r.n_chars) == (f"kept {k}", k, -1.0, len(r.text)) for k, r in rows.items())
    prints = {simhash.fingerprint(t) for _, t in texts[:30]}
    assert len(rows) >= len(prints) - 5

    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(rows)
    assert all(r.offset + r.length <= 2048 for r in packed)


def test_an_empty_table_passes_all_stages(spark, scratch):
    assert corpus_pipeline.run(spark, table(spark, scratch, [])).count() == 0
