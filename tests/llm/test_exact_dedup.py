"""Test exact deduplication: which record is kept, and how prefix collisions are resolved."""

import random
from collections import defaultdict

from seedline.llm import jobs, statements
from seedline.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_rows, assert_same_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def test_job_matches_reference_sql(spark, data_dir, duck):
    expected = duck.sql(statements.EXACT_DUPLICATES).to_arrow_table()
    assert_same_table(jobs.exact_copies(spark, data_dir).toArrow(), expected)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    prefix = generate_text(1, 100)
    rows = [(1, "ab"), (3, "a\vb"), (2, "a b"), (None, "a\nb"), (4, "a b"), (5, "Ab")]
    rows += [(6, prefix + "x"), (7, prefix + "y"), (8, prefix + " y")]
    expected = [
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (None, 2, 4, False),
    ]
    expected += [(4, 4, 1, True), (5, 5, 1, True), (6, 6, 1, True)]
    expected += [(7, 8, 2, False), (8, 8, 2, True)]
    assert_rows(
        find_exact_duplicates(documents(spark, rows)),
        "doc_id keep_id group_size kept",
        expected,
    )


def test_random_and_edge_case_rows_match_grouping_by_content(spark):
    rng = random.Random(0)
    texts = ("".join(rng.choices("aé😀 \n\v", k=rng.randrange(9))) for _ in range(600))
    rows = [
        (rng.choice([None, 5, n, n]), text) for n, text in enumerate(texts)
    ] + EDGE_CASE_ROWS
    groups = defaultdict(list)
    for row in rows:
        groups[b"".join((row[1] or "").encode().split())].append(row)
    expected = []
    for group in groups.values():
        group.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        expected += [
            (row[0], group[0][0], len(group), n == 0) for n, row in enumerate(group)
        ]
    result_df = find_exact_duplicates(documents(spark, rows), prefix_chars=2)
    assert_rows(result_df, "doc_id keep_id group_size kept", expected)


def test_deduplicates_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    expected = [
        (902, 4),
        (None, 1),
        (904, 1),
        (905, 1),
        (906, 2),
        (907, 1),
        (907, 1),
        (-1, 1),
    ]
    result_df = find_exact_duplicates(docs_df)
    assert result_df.count() == len(EDGE_CASE_ROWS)
    assert_rows(result_df.filter("kept"), "doc_id group_size", expected)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df, "doc_id digest", [(doc_id, "digest") for doc_id, _ in expected]
    )


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        find_exact_duplicates(docs_df).count()
        == drop_exact_duplicates(docs_df).count()
        == 0
    )
