from reelmill.llm.line_frequency import (
    QualityThresholds,
    quality_verdicts,
    remove_boilerplate,
)
from tests.llm.support import INVALID_ID_DOCS, documents, with_conflicting_columns
from tests.support import rows_of

LENIENT_LIMITS = QualityThresholds(
    line_documents=2, harmless_documents=1, line_share=1, kept_letters=5, min_words=1
)


def test_removes_repeated_lines_per_host(spark, cluster_plans):
    docs = documents(
        spark,
        [
            (1, "Page 1 of 9\nalpha story\n--", None),
            (2, "beta story\n\npage 2 OF 9!\n--", None),
            (3, "Page 3 of 9\nhm\n--", None),
            (4, "Page 4 of 9\ngamma\nPage 5 of 8\npage 6 of 7", "other"),
            (5, "Page 7 of 9\ndelta", "other"),
        ],
    )
    verdicts_df = quality_verdicts(docs, limits=LENIENT_LIMITS)
    assert rows_of(verdicts_df, "doc_id", "removed_lines", "depleted", "kept") == [
        (1, [0], False, True),
        (2, [2], False, True),
        (3, [0], True, False),
        (4, [], False, True),
        (5, [], False, True),
    ]
    cleaned_rows = rows_of(remove_boilerplate(docs, limits=LENIENT_LIMITS))
    assert cleaned_rows[:2] == [
        (1, "alpha story\n--", None),
        (2, "beta story\n\n--", None),
    ]
    assert cleaned_rows[2:] == rows_of(docs)[3:]


def test_overlapping_repeats_count_each_word_once(spark):
    verdicts_df = quality_verdicts(
        documents(spark, ["a a a a", "a b c x a b c", "a b a b", "a a a"])
    )
    assert rows_of(verdicts_df, "doc_id", "n_repeat_words") == [
        (0, 4),
        (1, 6),
        (2, 0),
        (3, 0),
    ]


def test_handles_invalid_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, INVALID_ID_DOCS))
    cleaned_df = remove_boilerplate(docs, limits=LENIENT_LIMITS)
    assert cleaned_df.columns == docs.columns
    assert rows_of(cleaned_df, "text", "words") == [
        ("the greater", "mine"),
        ("twice", "mine"),
    ]
