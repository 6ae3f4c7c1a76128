"""Test the Markov reports against reference chains built from sequences and solved iteratively."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from leadcast.operators.markov import solve_chain
from leadcast.reports import attribution, journeys, queries
from leadcast.sql_twins import load_sql
from tests.support import (
    assert_same_rows,
    data_dir,
    hit,
    hits_table,
    july_date,
    to_records,
    sessions_table,
    run_duckdb_query,
    table,
)

START, WON, LOST = 0, 1, 2


@pytest.fixture(params=["supplied", "awkward"])
def folder(request) -> str:
    if request.param == "supplied":
        return data_dir("sf0.01")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward")


def solve_markov_chain(
    sequences: list[list], removed_state: str | None = None
) -> tuple[dict, dict]:
    """Return each state's conversion probability and expected number of steps to absorption."""
    states = list({state for sequence in sequences for state in sequence} | {WON, LOST})
    transitions = np.zeros((len(states), len(states)))
    for origin, target in (
        pair for sequence in sequences for pair in pairwise(sequence)
    ):
        transitions[
            states.index(origin),
            states.index(LOST if target == removed_state else target),
        ] += 1
    transitions /= transitions.sum(axis=1, keepdims=True).clip(1)
    conversion_probs = expected_steps = np.zeros(len(states))
    for _ in range(20_000):
        conversion_probs = transitions @ conversion_probs + np.array(
            [state == WON for state in states]
        )
        expected_steps = transitions @ (expected_steps + 1)
    return dict(zip(states, conversion_probs)), dict(zip(states, expected_steps))


def build_state_sequences(
    sql: str, folder: str, keep_converting_step: bool
) -> list[list]:
    sequences = defaultdict(lambda: [START])
    for entity_id, state, converts in (
        row.values() for row in to_records(run_duckdb_query(sql, folder))
    ):
        if sequences[entity_id][-1] != WON:
            sequences[entity_id] += [state] * (keep_converting_step or not converts) + [
                WON
            ] * converts
    return [
        sequence if sequence[-1] == WON else [*sequence, LOST]
        for sequence in sequences.values()
    ]


def test_action_conversion_odds_match_reference(spark, folder):
    sql = f"""
        SELECT session_id, event_action, is_action FROM ({load_sql("parsed_hits")})
        WHERE session_id IS NOT NULL AND hit_number IS NOT NULL AND event_action IS NOT NULL
        ORDER BY hit_number, row_no
    """
    sequences = build_state_sequences(sql, folder, keep_converting_step=False)
    conversion_probs, expected_steps = solve_markov_chain(sequences)
    occurrences = Counter(state for sequence in sequences for state in sequence[1:-1])
    assert_same_rows(
        queries.action_conversion_odds(spark, folder),
        [
            (action, count, conversion_probs[action], expected_steps[action])
            for action, count in occurrences.items()
        ],
    )


def test_markov_attribution_matches_reference_removal_effects(spark, folder):
    sql = f"""
        SELECT client_id, utm_medium, converts FROM ({load_sql("client_visits")}) ORDER BY place
    """
    sequences = build_state_sequences(sql, folder, keep_converting_step=True)
    touch_counts = Counter(state for sequence in sequences for state in sequence[1:-1])
    baseline_prob = solve_markov_chain(sequences)[0][START]
    effects = {
        medium: 1 - solve_markov_chain(sequences, medium)[0][START] / baseline_prob
        for medium in touch_counts
    }
    conversions_per_effect = sum(sequence[-1] == WON for sequence in sequences) / sum(
        effects.values()
    )
    assert_same_rows(
        queries.markov_attribution(spark, folder),
        [
            (medium, touch_counts[medium], effect, effect * conversions_per_effect)
            for medium, effect in effects.items()
        ],
    )


def test_probabilities_are_exactly_zero_without_conversions(spark):
    sessions = sessions_table(
        spark, [{"session_id": "a", "client_id": "c", "visit_date": july_date(1)}]
    )
    hits = hits_table(spark, [hit("a"), hit("a")])
    assert_same_rows(
        attribution.markov_attribution(sessions, hits), [("(none)", 1, 0.0, 0.0)], 0
    )
    assert_same_rows(journeys.action_conversion_odds(hits), [("view", 2, 0.0, 2.0)], 0)


def test_large_chain_with_long_sequences_matches_matrix_inversion(spark):
    num_states, rng = 2000, np.random.default_rng(0)
    sequences = [
        [None, *rng.integers(num_states, size=20).tolist()] for _ in range(2000)
    ]
    sequences[0] += [7] * 300_000
    counts = Counter(
        pair
        for n, sequence in enumerate(sequences)
        for pair in pairwise(sequence + [None] * (n % 2))
    )
    occurrences = np.bincount(
        [state for sequence in sequences for state in sequence[1:]]
    )
    transition_probs = np.zeros((num_states, num_states + 1))
    for (origin, target), count in counts.items():
        if origin is not None:
            transition_probs[origin, num_states if target is None else target] = (
                count / occurrences[origin]
            )
    assert transition_probs[7, 7] > 0.9999

    fundamental = np.linalg.inv(np.eye(num_states) - transition_probs[:, :num_states])
    expected = (
        range(num_states),
        occurrences,
        fundamental @ transition_probs[:, num_states],
        fundamental.sum(1),
        fundamental.diagonal(),
    )
    transitions_df = table(
        spark,
        "origin int, target int, count long",
        [(*pair, n) for pair, n in counts.items()],
    )
    assert_same_rows(solve_chain(transitions_df), zip(*expected))
