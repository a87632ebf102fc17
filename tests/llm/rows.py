"""Small document tables for the tests; all texts are made up."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SHARED = "This sentence stands in several documents."
STORY = " ".join(f"word{k} goes by" for k in range(60))

TEXTS = [
    (1, f"{SHARED}\nOne of its own, long enough to count.\n\n"),
    (2, f"  {SHARED.upper()}\t\nshort"),
    (3, f"{SHARED}\r\n{SHARED}\nover"),
    (4, None),
    (5, ""),
    (6, "   \t "),
    (7, STORY),
    (8, STORY),
    (9, STORY.replace("word30", "word31")),
    (10, "don't we'll  it's     　xé中\U0001F600 12² ''s 's"),
    (11, "Été Été <|endoftext|>\n\n\n  end  "),
    (12, "long " * 3000),
    (12, "long " * 3000),
    (13, "the same id"),
    (13, "and another text"),
    (None, "no id at all"),
]


def documents(spark, texts=TEXTS):
    """A table with columns whose names the operators use themselves."""
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)
