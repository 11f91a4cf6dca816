import random

from feedlake.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from tests.builders import assert_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import documents

LINES = [
    "",
    "nine long",
    "é" * 9,
    "é" * 10,
    "É" * 10,
    "ten long !",
    " \tTEN long !\r",
    "\xa0ten long !",
    "\x1cten long !",
    *["the footer of every page"] * 8,
    *(f"line number {i}" for i in range(12)),
]


def test_keeps_duplicate_lines_only_in_first_document(spark, as_on_a_cluster):
    rng = random.Random(1)
    texts = {
        n: "\n".join(rng.choices(LINES, k=rng.randrange(9))) for n in range(-50, 100)
    }
    long_text = "\n".join(f"line number {i}" for i in range(3000))
    texts |= {100: None, 101: long_text, 102: "x" * 10**6, 103: "X" * 10**6 + "\n"}
    docs_df = documents(spark, texts)
    assert_rows(
        apply_keep_bitmaps(docs_df, build_keep_bitmaps(docs_df)),
        brute_force.expected_line_dedup(texts),
    )


def test_bitmaps_are_run_length_encoded_and_apply_only_to_matching_text(spark):
    shared_line = "a shared line"
    mixed_text = f"a\nb\n{shared_line}\n{shared_line}\nc"
    rows = [
        (None, "a line of no id"),
        (1, f"{shared_line}\n{shared_line}"),
        (2, mixed_text),
        (2, mixed_text),
    ]
    docs_df = documents(spark, [*rows, (2, "a line of no id\nb\nc"), (3, shared_line)])
    bitmaps_df = build_keep_bitmaps(docs_df)
    runs = [
        (doc_id, [tuple(run.values()) for run in keep_runs])
        for doc_id, keep_runs in collect_rows(bitmaps_df, "doc_id", "keep")
    ]
    assert "text" not in bitmaps_df.columns
    assert sorted(runs) == [
        (1, [(0, 2)]),
        *[(2, [(0, 2), (4, 1)])] * 2,
        (2, [(0, 3)]),
        (3, []),
    ]
    assert_rows(
        apply_keep_bitmaps(docs_df, bitmaps_df).select("text"),
        zip(
            [
                f"{shared_line}\n{shared_line}",
                "a\nb\nc",
                "a\nb\nc",
                "a line of no id\nb\nc",
                "",
            ]
        ),
    )
