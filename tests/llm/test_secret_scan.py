"""Secret scanning tests. All credentials here are synthetic and grant no access."""

import hashlib
import re
import string
from random import Random

import pytest

from glucostride.llm import queries
from glucostride.llm.automata import infer_automaton
from tests.llm.building import documents, table

HEX_DIGITS = "0123456789abcdef"
SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def random_api_key(seed):
    return "zq_" + "".join(
        Random(seed).choices(string.ascii_letters + string.digits, k=24)
    )


def random_long_word(seed):
    return "".join(
        Random(seed).choices(["inter", "nation", "ally", "re", "ing", "con"], k=8)
    )


def reference_base_spans(text):
    rules = [
        (SECRET_ASSIGNMENT_PATTERN, 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    spans = [
        (match.start(), priority, match.end())
        for priority, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (("assign", "access", "hex")[priority], start, end)
        for start, priority, end in sorted(spans)
    ]


def test_state_merging_recovers_small_grammar_with_normalized_probabilities():
    rng = Random(1)
    automaton = infer_automaton(
        "-" + "_." * int(rng.expovariate(0.5)) for _ in range(3000)
    )
    assert len(automaton.states) == 4
    for state in automaton.states:
        assert sum(2**log2_prob for log2_prob, _ in state.values()) == pytest.approx(1)
    assert (
        automaton.log2_probability("-" + "_." * 30)
        > automaton.log2_probability("-._") - 5
    )
    assert 2 ** automaton.log2_probability("-") == pytest.approx(0.39, abs=0.03)
