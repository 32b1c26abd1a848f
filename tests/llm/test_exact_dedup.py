from pyspark.sql.functions import col, lower

from reelmill.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.support import INVALID_ID_DOCS, documents, with_conflicting_columns
from tests.support import rows_of


def test_texts_differing_by_one_byte_are_not_duplicates(spark, cluster_plans):
    length = 600_000
    positions = [0, 63, 64, 4159, 4160, 266_303, 266_304, length - 1]
    texts = ["x" * pos + "y" + "x" * (length - pos - 1) for pos in positions]
    marked_df = mark_exact_duplicates(
        documents(spark, [*texts, texts[1], f" {texts[-1]}"])
    )
    keep_ids = [keep_id for _, keep_id in rows_of(marked_df, "doc_id", "keep_id")]
    assert keep_ids == [0, 1, 2, 3, 4, 5, 6, 9, 1, 9]


def test_dedup_key_and_preference_are_configurable(spark):
    docs = documents(
        spark, [(1, "A b", None), (2, "a B", "x"), (3, "a b", "x"), (4, "ab", "z")]
    )
    marked_df = mark_exact_duplicates(docs, key=lower("text"), prefer=col("source"))
    assert rows_of(marked_df, "doc_id", "keep_id", "group_size", "kept") == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
    ]


def test_handles_invalid_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, [*INVALID_ID_DOCS, (4, " ")]))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows_of(deduped_df, "doc_id", "text") == [
        (1, "twice"),
        (2, "the greater"),
        (4, " "),
    ]
