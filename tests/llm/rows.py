"""Made-up documents with odd cases, for the document operators' tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def make(spark: SparkSession, texts: dict[int, str | None], schema: str = SCHEMA) -> DataFrame:
    """Documents with the given texts by doc_id."""
    rows = [(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, schema)


ODD_TEXTS = {
    1: None, 2: "", 3: "   \n\t\n", 4: "One two three four five six seven eight nine ten.", 5: "Ünï cödé 中文 \U0001f600 x",
    6: "one TWO three four five six seven eight nine ten.", 7: "One two three four five six seven eight nine ten.",
    8: "a b c a b c a b c\na b c\na b c\n\nx", 9: "word " * 3000, 10: "z" * 5000, 11: "\x00 \x0b \x85   end",
}
