import struct
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from bunkhouse.llm.genetic import Island
from bunkhouse.llm.jobs import PACKING_TOKENIZER, packed_pieces, tokenizer_path
from bunkhouse.llm.packing import EvolutionConfig, assemble_sequences, pack
from bunkhouse.llm.pieces import tokenize_into_pieces
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    sort_rows,
    generate_text,
    read_rows,
)
from tests.llm.test_tokens import reference_token_ids, generate_edge_case_texts
from tests.tables import to_records


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids(PACKING_TOKENIZER, [text for _, text in rows])
    ):
        token_ids = [*token_ids, 1]
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    start // capacity,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return sort_rows(pieces)


def count_gapless_sequences(rows: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def reference_best_fit(lengths: list[int], capacity: int) -> int:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return len(loads)


def generate_triplet_lengths(num_bins: int) -> list[int]:
    """Generate three lengths per bin that sum to exactly 1000. Greedy packing performs poorly on this input."""
    rng = Random(num_bins)
    pairs = [(rng.randint(380, 490), rng.randint(251, 255)) for _ in range(num_bins)]
    return [
        length for long, short in pairs for length in (long, short, 1000 - long - short)
    ]


def make_corpus_with_lengths(spark, lengths: list[int | None]):
    return make_corpus(
        spark, [(length, None) for length in lengths], "offset"
    ).withColumn("length", col("doc_id"))


def test_crossover_assigns_each_piece_once_and_inherits_whole_bins():
    lengths = np.array(generate_triplet_lengths(30))
    island = Island(lengths, 1000, "test")
    parent = island.founder(tighten=False)
    donor = island.packing(np.arange(90) // 3)
    assert len(parent.loads) == reference_best_fit(lengths.tolist(), 1000)
    for _ in range(50):
        child = island.crossover(parent, donor)
        assert (
            child.loads.max() <= 1000
            and (np.bincount(child.bin_of, lengths) == child.loads).all()
        )
        assert any(len(set(bins)) == 1 for bins in child.bin_of.reshape(-1, 3))


def test_evolution_improves_on_initial_population_and_is_deterministic():
    def run_evolution() -> tuple:
        island = Island(np.array(generate_triplet_lengths(40)), 1000, "test")
        initial = island.founder(tighten=False)
        return initial, island.evolve([initial] * 4, children=300)[0]

    initial, best = run_evolution()
    assert (
        len(best.loads) < len(initial.loads)
        and (run_evolution()[1].bin_of == best.bin_of).all()
    )


def test_packing_in_small_pools_outperforms_global_best_fit(scattered):
    lengths = generate_triplet_lengths(200) + [1000] * 5 + [7] * 300
    rows = to_records(
        pack(
            make_corpus_with_lengths(scattered, lengths),
            1000,
            EvolutionConfig(pool_pieces=200, islands=3),
        )
    )
    assert sorted(row["length"] for row in rows) == sorted(lengths)
    assert count_gapless_sequences(rows, 1000) < reference_best_fit(lengths, 1000)
    assert_extra_columns_preserved(rows)


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "same"),
        (None, "same"),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, generate_text(5, 5000)),
    ]
    rows += list(enumerate(generate_edge_case_texts(40), 10))
    packed_df = pack(
        tokenize_into_pieces(
            make_corpus(spark, rows), tokenizer_path(PACKING_TOKENIZER), 64, end_id=1
        ),
        64,
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in to_records(assemble_sequences(packed_df))
    }
    packed_rows = to_records(packed_df)
    actual = [
        (
            *(row[name] for name in ("doc_id", "piece", "start", "length")),
            sequences[row["sequence_id"]][4 * row["offset"] :][: 4 * row["length"]],
        )
        for row in packed_rows
    ]
    assert sort_rows(actual) == reference_pieces(rows, 64)
    assert count_gapless_sequences(packed_rows, 64) == len(sequences)


def test_empty_corpus(spark):
    assert (
        to_records(
            pack(
                tokenize_into_pieces(
                    make_corpus(spark, []), tokenizer_path(PACKING_TOKENIZER), 64, 1
                ),
                64,
            )
        )
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(SparkRuntimeException, match="1 to 10 tokens"):
        pack(make_corpus_with_lengths(spark, [length]), 10)


def test_sample_documents_pack_into_minimum_number_of_sequences(spark, small_dir):
    rows = to_records(packed_pieces(spark, small_dir))
    pieces = reference_pieces(read_rows(small_dir, "documents", "doc_id", "text"), 4096)
    assert sort_rows(tuple(row.values())[:5] for row in rows) == [
        (*piece, zlib.crc32(ids)) for *piece, ids in pieces
    ]
    assert count_gapless_sequences(rows, 4096) == -(
        -sum(row["length"] for row in rows) // 4096
    )
