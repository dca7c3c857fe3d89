"""Tests that scanning token files recovers document lengths regardless of block boundaries."""

import random

import numpy as np
import pytest

from roadtick.llm.token_counts import document_lengths, token_files
from tests.building import create_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

END = 0x0102


def write_token_file(
    path, lengths: list[int], trailing_tokens: int = 0, token_type: str = "<u2"
) -> list[tuple]:
    """Write documents plus any unterminated trailing tokens, and return the expected rows."""
    token_ids, rows = [], []
    for doc_index, length in enumerate(
        [*lengths, *([trailing_tokens] if trailing_tokens else [])]
    ):
        is_terminated = doc_index < len(lengths)
        rows.append((f"file:{path}", doc_index, len(token_ids), length, is_terminated))
        # Consecutive 0x0201 tokens contain the separator's bytes at an unaligned offset.
        token_ids += [0x0201] * length + [END] * is_terminated
    path.write_bytes(np.array(token_ids, token_type).tobytes())
    return rows


@pytest.mark.parametrize(
    ("block_tokens", "token_type"),
    [(1, "<u2"), (7, "<u2"), (64, ">i4"), (10**6, "<u2")],
)
def test_round_trip(spark, tmp_path, block_tokens, token_type):
    lengths = random.Random(1).choices([0, 1, 6, 7, 13, 300], k=30)
    files = {
        "many.bin": (lengths, 0),
        "a 100% open.bin": ([0, 0, 6], 20),
        "one": ([], 500),
    }
    files |= {"empty": ([], 0), "bare": ([0], 0)}
    expected = [
        row
        for name in files
        for row in write_token_file(tmp_path / name, *files[name], token_type)
    ]
    actual = document_lengths(
        token_files(spark, str(tmp_path)), END, token_type, block_tokens
    )
    assert_same_rows(actual, expected)


def test_ignores_duplicate_or_null_listings_and_partial_last_token(spark, tmp_path):
    file = tmp_path / "torn"
    expected = write_token_file(file, [3, 2])
    file.write_bytes(file.read_bytes() + b"\x02")
    rows = [(f"file:{file}", 15)] * 2 + [(None, 4), ("nowhere", None)]
    listing = with_conflicting_columns(
        create_df(spark, "path string, length long", rows)
    )
    assert_same_rows(document_lengths(listing, END), expected)


def test_raises_if_file_is_shorter_than_listed(spark, tmp_path):
    write_token_file(tmp_path / "short", [3])
    listing = create_df(spark, "path string, length long", [(f"{tmp_path}/short", 100)])
    with pytest.raises(Exception, match="shorter than it was listed"):
        document_lengths(listing, END)


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert document_lengths(token_files(spark, str(tmp_path)), END).isEmpty()
