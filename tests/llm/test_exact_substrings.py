"""Test prefix doubling and substring deduplication against brute-force window counting."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from formtally.llm.anchors import find_anchors
from formtally.llm.exact_substrings import remove_duplicate_substrings
from formtally.llm.prefix_doubling import find_tied_suffixes, with_ranks
from formtally.llm.queries import repeated_bytes
from formtally.llm.scratch import Scratch
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    generate_edge_case_corpus,
    generate_prose,
    read_document_texts,
)


def brute_force_substring_dedup(texts, length):
    """Return each text's removed spans and remaining bytes after dropping all repeated windows."""
    encoded = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [hash(d[pos : pos + length]) for pos in range(len(d) - length + 1)]
        for d in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    results = []
    for data, doc_hashes in zip(encoded, hashes_by_doc):
        duplicate_mask = np.zeros(len(data), bool)
        for pos, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                duplicate_mask[pos : pos + length] = True
        span_bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        remaining_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (list(zip(span_bounds[::2], span_bounds[1::2])), remaining_bytes)
        )
    return results


def generate_overlapping_texts(rng, alphabet, length):
    """Generate texts that share substrings near the length threshold, including periodic ones."""
    sources = ["".join(rng.choices(alphabet, k=4 * length)) for _ in range(3)]
    sources += [unit * 4 * length for unit in ("a", "ab", "abé")]

    def sample_fragment():
        start = rng.randrange(length)
        size = rng.randint(length // 2, 3 * length // 2)
        return rng.choice(sources)[start : start + size] + "".join(
            rng.choices(alphabet, k=2)
        )

    return [
        "".join(sample_fragment() for _ in range(rng.randint(0, 4))) for _ in range(25)
    ]


def assert_matches_brute_force(spark, texts, length, **options):
    rows = index_by_doc_id(
        remove_duplicate_substrings(documents(spark, texts), length, **options)
    )
    actual = [
        (list(map(tuple, rows[doc_id].spans)), bytes(rows[doc_id].kept))
        for doc_id in range(len(texts))
    ]
    assert actual == brute_force_substring_dedup(texts, length)


def test_prefix_doubling_groups_suffixes_by_equal_prefix(spark):
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"ab", k=120)) for _ in range(3)]

    # Prefixes are capped at 11 bytes: double through 1, 2, 4 and 8, then extend by the last 3.
    def get_offsets(size):
        return [
            min(covered, size - covered) for covered in (1, 2, 4, 8) if covered < size
        ]

    positions = [(key, pos) for key in range(3) for pos in range(120)]
    rows = [
        (key, pos, texts[key][pos], get_offsets(min(11, 120 - pos)))
        for key, pos in positions
    ]
    suffixes_df = spark.createDataFrame(
        rows, "key long, position int, rank long, offsets array<int>"
    )
    expected = defaultdict(set)
    actual = defaultdict(set)
    for key, pos in positions:
        expected[texts[key][pos : pos + 11]].add((key, pos))
    with Scratch() as scratch:
        for key, position, prefix, ties, shared in find_tied_suffixes(
            suffixes_df, scratch
        ).collect():
            actual[prefix, ties, shared].add((key, position))
    for (_, ties, shared), ((key, pos), *_) in actual.items():
        matching_keys = [
            k
            for k, start in positions
            if texts[k].startswith(texts[key][pos : pos + 11], start)
        ]
        assert (ties, shared) == (len(matching_keys), len(set(matching_keys)) > 1)
    tied_groups = [
        sorted(sorted(g) for g in groups.values() if len(g) > 1)
        for groups in (actual, expected)
    ]
    assert tied_groups[0] == tied_groups[1]


def test_ranking_spreads_skewed_key_across_partitions(cluster_like):
    rank_expr = "IF(id % 2 = 0, -1, id DIV 4) AS rank"
    pairs_df = cluster_like.range(0, 40_000, 1, 8).selectExpr(
        "id AS position", rank_expr
    )
    ranked_df = with_ranks(
        pairs_df, pairs_df.groupBy("rank").agg(expr("count(*) AS ties")), ["rank"]
    )
    rows = ranked_df.select(
        "position", "ties", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in rows) == list(enumerate([20_000, 2] * 20_000))
    assert max(Counter(row.task for row in rows).values()) < 40_000 / 5


@pytest.mark.parametrize("length", [2, 3, 7, 16, 50, 400])
@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh é"])
def test_equal_windows_have_equal_in_bounds_anchor_offsets(length, alphabet):
    texts = [
        text.encode()
        for text in generate_overlapping_texts(random.Random(length), alphabet, length)
    ]
    texts = [text for text in texts if len(text) >= length]
    data = b"".join(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    anchors = find_anchors(data, bounds, length)
    offsets_by_window, starts = {}, []
    for stops, first_window, num_windows in zip(
        anchors.stops, anchors.first_window, anchors.windows
    ):
        for pos in range(first_window, first_window + num_windows):
            offsets = (stops - pos).tolist()
            assert 0 <= offsets[0] < offsets[-1] <= length
            assert (
                offsets_by_window.setdefault(data[pos : pos + length], offsets)
                == offsets
            )
            starts.append(pos)
    assert starts == [
        pos
        for start, end in zip(bounds, bounds[1:])
        for pos in range(start, end - length + 1)
    ]


@pytest.mark.parametrize(
    ("length", "alphabet"), [(12, "abc"), (60, "ab"), (400, "abcdefgh é")]
)
def test_dedup_matches_brute_force_with_sliced_groups(cluster_like, length, alphabet):
    texts = [
        *generate_overlapping_texts(random.Random(length), alphabet, length),
        *generate_edge_case_corpus(count=4),
    ]
    assert_matches_brute_force(cluster_like, texts, length, ties_per_slice=3)


def test_dedup_respects_exact_threshold_and_document_boundaries(spark):
    rng = random.Random(2)
    shared, near_miss, split_passage, filler = (
        rng.randbytes(n).hex() for n in (200, 200, 300, 200_000)
    )
    texts = [
        f"<{shared}>",
        f"{filler}({shared})",
        f"<{near_miss[1:]}>",
        f"({near_miss[1:]})",
    ]
    texts += [
        f"{generate_prose(rng, 9)}{split_passage[:300]}",
        f"{split_passage[300:]}{generate_prose(rng, 9)}",
        split_passage,
    ]
    assert [spans for spans, _ in brute_force_substring_dedup(texts, 400)][::2] == [
        [(1, 401)],
        [],
        [],
        [],
    ]
    assert_matches_brute_force(spark, texts, 400)


def test_passages_just_below_threshold_are_flagged_but_not_removed(spark):
    rng = random.Random(3)
    passages = [
        generate_prose(rng, 9).encode()[:320].decode(errors="ignore")
        for _ in range(100)
    ]
    texts = [
        f"{generate_prose(rng, 5)} {passage} {generate_prose(rng, 5)}"
        for passage in passages * 2
    ]
    texts += [
        generate_prose(rng, 10) * 2,
        *(generate_prose(rng, 20) for _ in range(50)),
    ]
    rows = index_by_doc_id(remove_duplicate_substrings(documents(spark, texts)))
    assert [doc_id for doc_id, row in rows.items() if row.spans] == [200]
    flagged_ids = {doc_id for doc_id, row in rows.items() if row.shares_passage}
    assert len(flagged_ids) >= 180 and max(flagged_ids) < 200


def test_texts_are_shuffled_once(run_and_list_plans, sample_tables):
    def build_query(spark):
        return remove_duplicate_substrings(
            spark.read.parquet(f"{sample_tables}/documents.parquet")
        )

    *_, last_plan = run_and_list_plans(build_query)
    assert re.search(r"ReusedExchange \[.*\nOutput.*data#", last_plan)


def test_report_matches_brute_force(spark, medium_tables):
    texts = read_document_texts(medium_tables)
    expected = {
        doc_id: (
            doc_id,
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (spans, remaining_bytes) in zip(
            texts, brute_force_substring_dedup(texts.values(), 400)
        )
    }
    assert (
        index_by_doc_id(repeated_bytes(spark, medium_tables).drop("shares_passage"))
        == expected
    )
