"""Test that token totals maintained incrementally from a change feed match a full recomputation."""

import os
from collections import defaultdict
from pathlib import Path

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    collect_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from wardflow.llm.token_counts import TokenRollup, read_vocabulary
from wardflow.sources.files import Folder

FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
CORPUS = [
    ("web", "en", generate_text(1, 30)),
    ("web", "de", generate_text(2, 40)),
    ("books", None, generate_text(3, 50)),
]
CORPUS += [(None, "en", text) for _, text in EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def vocabularies():
    return [read_vocabulary(Path(os.environ["TOKENIZER_DIR"], name)) for name in FILES]


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "totals"))


@pytest.fixture
def commit(spark, rollup, vocabularies):
    def commit_batch(batch_id, batch_vocabularies=vocabularies[2:], **changes):
        rows = [
            (change_type, *row)
            for change_type, changed_rows in changes.items()
            for row in changed_rows
        ]
        changes_df = spark.createDataFrame(
            rows, "change string, source string, lang string, text string"
        ).coalesce(2)
        return rollup.commit(
            batch_id, with_conflicting_columns(changes_df), batch_vocabularies
        )

    return commit_batch


def recompute_totals(corpus, vocabularies):
    groups = defaultdict(list)
    for vocabulary in vocabularies:
        count_tokens = vocabulary.counter()
        for source, lang, text in corpus:
            groups[source, lang, vocabulary.version].append(
                (1, count_tokens(text or ""), len((text or "").encode()))
            )
    return [(*group_key, *map(sum, zip(*rows))) for group_key, rows in groups.items()]


def test_each_tokenizer_format_counts_plain_text(vocabularies):
    count_tiktoken, count_huggingface, count_sentencepiece = (
        vocabulary.counter() for vocabulary in vocabularies
    )
    assert (
        count_tiktoken("Hello world")
        == count_huggingface("Hello world")
        == count_sentencepiece("Hello world")
        == 2
    )
    assert count_tiktoken("<|endoftext|>") == count_huggingface("<|endoftext|>") > 1
    assert count_tiktoken("") == count_huggingface("") == count_sentencepiece("") == 0
    assert len({vocabulary.version for vocabulary in vocabularies}) == 3


def test_long_whitespace_runs_are_counted_exactly(vocabularies):
    count_tiktoken, count_huggingface, _ = (
        vocabulary.counter() for vocabulary in vocabularies
    )
    text = (
        "one"
        + "\n" * 100_003
        + " two\x1c"
        + " \n\n" * 40_000
        + "three"
        + "\n" * 100_001
    )
    assert count_tiktoken(text) == count_huggingface(text)
    assert count_tiktoken(" " * 2_000_000 + "x") == 2_000_000


def test_applies_inserts_deletes_and_updates(rollup, commit, vocabularies):
    updated_row = ("web", "fr", generate_text(4, 7))
    inserted_row = ("news", "en", generate_text(5, 9))
    commit("first", vocabularies, insert=CORPUS)
    commit(
        "second",
        vocabularies,
        delete=[CORPUS[2]],
        revise_from=[CORPUS[1]],
        revise_to=[updated_row],
        insert=[inserted_row],
    )
    assert_rows_equal(
        rollup.totals(),
        recompute_totals(
            [CORPUS[0], updated_row, inserted_row, *CORPUS[3:]], vocabularies
        ),
    )
    assert_rows_equal(
        rollup.totals(as_of="first"), recompute_totals(CORPUS, vocabularies)
    )
    retractions = [
        (*row[:3], *(-total for total in row[3:]))
        for row in recompute_totals(CORPUS[1:3], vocabularies)
    ]
    assert_rows_equal(
        rollup.delta("second"),
        retractions + recompute_totals([updated_row, inserted_row], vocabularies),
    )


def test_commit_is_idempotent_even_after_failed_attempt(
    rollup, commit, vocabularies, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "create_text", lambda *_: 1 / 0)
        commit("first", insert=CORPUS[:2])
    assert_rows_equal(rollup.totals(), [])
    batches = [("first", CORPUS[:2]), ("empty", []), ("last", CORPUS[2:3])]
    commit_results = [commit(batch_id, insert=rows) for batch_id, rows in 2 * batches]
    assert commit_results == [True] * 3 + [False] * 3 and rollup.batch_ids() == [
        "first",
        "empty",
        "last",
    ]
    assert_rows_equal(rollup.totals(), recompute_totals(CORPUS[:3], vocabularies[2:]))


@pytest.mark.parametrize(
    "changes",
    [
        {"upsert": CORPUS[:1]},
        {"delete": CORPUS[1:2]},
        {"delete": [("web", "en", "other text")]},
    ],
)
def test_invalid_batch_leaves_state_unchanged(rollup, commit, changes):
    commit("first", insert=CORPUS[:1])
    totals_before = collect_sorted_tuples(rollup.totals())
    with pytest.raises(ValueError, match="faulty"):
        commit("faulty", **changes)
    assert collect_sorted_tuples(
        rollup.totals()
    ) == totals_before and rollup.batch_ids() == ["first"]


def test_totals_read_only_latest_batch(rollup, commit):
    for i in range(3):
        commit(f"batch-{i}", insert=CORPUS[:1])
    assert all("/batch-2-" in file for file in rollup.totals().inputFiles())
