"""Tests for periodic run detection against brute-force search. All test texts are synthetic."""

import random
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcast.llm.periodic_runs import RunPolicy, collapse_runs
from stationcast.llm.queries import summarise_runs
from tests.llm.corpora import random_words, table, with_clashing_columns


def brute_force_runs(
    words: list, policy: RunPolicy = RunPolicy()
) -> list[tuple[int, int, int]]:
    word_ids = {word: index for index, word in enumerate(words)}
    codes = np.array([word_ids[word] for word in words])
    periods = {}
    for period in range(1, len(words) // policy.min_repeats + 1):
        boundaries = np.diff(
            codes[period:] == codes[:-period], prepend=False, append=False
        )
        for start, end in np.flatnonzero(boundaries).reshape(-1, 2).tolist():
            if end + period - start >= max(
                policy.min_words, policy.min_repeats * period
            ):
                periods.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def remove_repeats(words: list, runs: list) -> list:
    drop_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in drop_indices]


def summarize_runs(words: list[bytes]) -> tuple:
    runs = brute_force_runs(words)
    top_run = max(runs, key=lambda run: run[1] / run[2], default=None)
    serialized = "".join("{},{},{}\n".format(*run) for run in runs).encode()
    digests = [
        sha256(data).hexdigest()
        for data in (serialized, b" ".join(remove_repeats(words, runs)))
    ]
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def random_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices(["a", "b", "A", "é", "long" * 5], k=rng.randint(1, 3))
    pattern = random_nested_repeats(rng, depth - 1)
    return (pattern * 7)[: rng.randint(1, 6 * len(pattern))] + random_nested_repeats(
        rng, rng.randrange(depth)
    )


@pytest.mark.parametrize("policy", [RunPolicy(), RunPolicy(min_words=1, min_repeats=3)])
def test_short_texts_and_nested_repeats_match_brute_force(spark, policy):
    rng = random.Random(0)
    texts = [list(words) for size in range(13) for words in product("ab", repeat=size)]
    texts += [random_nested_repeats(rng, rng.randint(1, 5)) for _ in range(600)]
    documents = table(
        spark, [(key, " ".join(words)) for key, words in enumerate(texts)]
    )
    actual = collapse_runs(documents, policy).collect()
    assert len(actual) == len(texts)
    for key, text, runs in actual:
        expected = brute_force_runs(texts[key], policy)
        assert list(map(tuple, runs)) == expected
        assert text.split() == remove_repeats(texts[key], expected)


@pytest.mark.parametrize(
    ("unit", "spellings", "separator"),
    [
        ("character", "東京😀éa", ""),
        ("line", ["0 0 0 0 0 0 0", "x", "x ", "é é", " "], "\r\n\n"),
    ],
)
def test_character_and_line_runs_match_brute_force(spark, unit, spellings, separator):
    rng = random.Random(3)
    token_map = dict(zip(["a", "b", "A", "é", "long" * 5], spellings))
    texts = [
        [token_map[word] for word in random_nested_repeats(rng, rng.randint(0, 4))]
        for _ in range(300)
    ]
    rows = [*enumerate(map(separator.join, texts)), (-1, None), (-2, ""), (-3, "\n")]
    actual = (
        collapse_runs(table(spark, rows), RunPolicy(unit=unit)).sort("doc_id").collect()
    )
    assert actual[:3] == [(-3, "\n", []), (-2, "", []), (-1, None, [])]
    for (_, text, runs), tokens in zip(actual[3:], texts, strict=True):
        assert runs == brute_force_runs(tokens) and text == separator.join(
            remove_repeats(tokens, runs)
        )


def test_invalid_utf8_bytes_are_characters_and_do_not_merge_across_rows(spark):
    # Deliberately invalid: 0x80 is only valid as a UTF-8 continuation byte.
    hex_df = table(spark, [("E6",), ("8020" * 6 + "61",)], "code string").coalesce(1)
    documents = hex_df.select(F.unhex("code").cast("string").alias("text"))
    result_df = collapse_runs(documents, RunPolicy(unit="character")).select(
        F.hex("text"), "runs"
    )
    assert result_df.collect() == [("E6", []), ("802061", [(0, 6, 1)])]


def test_summary_matches_brute_force_including_ties(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "a b " * 6 + "c " * 6, "x y " * 7, "\x0b a\x0c\x1f b\r"]
    for _ in range(200):
        texts.append(
            "".join(
                rng.choice(["\n", " ", " \t"]) + w
                for w in random_nested_repeats(rng, 3)
            )
        )
    actual = summarise_runs(table(spark, enumerate(texts))).sort("doc_id").collect()
    assert [row[1:] for row in actual] == [
        summarize_runs((text or "").encode().split()) for text in texts
    ]


def test_preserves_edge_case_rows_and_whitespace_around_runs(spark):
    repetitive_text = "Title\n\n" + "buy  now\n" * 5 + "\tEnd "
    clean_text = " one two\r\none two "
    rows = [
        (1, repetitive_text),
        (1, repetitive_text),
        (None, clean_text),
        (2, None),
        (3, ""),
    ]
    rows += [(4, "a a a"), (5, "a a a")]
    documents = with_clashing_columns(table(spark, rows)).withColumn("found", F.lit(1))
    result_df = collapse_runs(documents.withColumn("runs", F.lit("theirs")))
    assert result_df.columns == [*documents.columns, "runs"]
    expected = ["Title\n\nbuy  now\n\tEnd "] * 2 + [text for _, text in rows[2:]]
    assert [row.text for row in result_df.collect()] == expected
    assert collapse_runs(table(spark, [])).count() == 0
    assert collapse_runs(table(spark, [(1, None)])).collect() == [(1, None, [])]
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_long_texts_are_searched_without_truncation(spark):
    passage = [f"w{i}" for i in range(70_001)]
    prefix = [
        f"{word}{i}" for i, word in enumerate(random_words(random.Random(2), 50_000))
    ]
    texts = [" ".join(prefix + passage * 4), "again " * 300_000]
    actual = collapse_runs(table(spark, enumerate(texts))).sort("doc_id").collect()
    assert [row.runs for row in actual] == [
        [(50_000, 280_004, 70_001)],
        [(0, 300_000, 1)],
    ]
    assert [row.text for row in actual] == [" ".join(prefix + passage), "again "]


def test_invalid_utf8_bytes_are_treated_as_words(spark):
    # Deliberately invalid: 0xFF never occurs in valid UTF-8.
    text = F.unhex(F.lit("FF20" * 6 + "FE")).cast("string")
    documents = spark.range(1).select(text.alias("text"))
    assert collapse_runs(documents).select(F.hex("text"), "runs").first() == (
        "FF20FE",
        [(0, 6, 1)],
    )


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="three or more"):
        RunPolicy(min_repeats=2)
