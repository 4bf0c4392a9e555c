"""License detection using templates with optional and wildcard regions, compiled to word NFAs."""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    lit,
    sort_array,
    struct,
)

from ingestlens.llm.frames import with_struct_fields
from ingestlens.llm.license_templates import TEMPLATES, Template
from ingestlens.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    map_texts,
    group_into_lists,
    lookup_vocabulary_indices,
    records,
)

# A template with this many mandatory words scores 0.5.
_HALF_SCORE_WORD_COUNT = 3

_SCAN_RESULT_SCHEMA = """
    struct<n_words long,
           matches array<struct<start long, end long, template string, label string, score double>>>
"""


@dataclass(frozen=True)
class Automaton:
    """A nondeterministic finite automaton (NFA) that matches one template.

    State n transitions to n + 1 on `words[n]`, or on any word if that is None. `skips[n]` holds
    its forward epsilon transitions, which consume no input. The last state is the accepting state.
    """

    words: tuple[bytes | None, ...]
    skips: dict[int, set[int]]
    mandatory: int

    @classmethod
    def compile(cls, markup: str) -> "Automaton":
        words = []
        skips = defaultdict(set)
        optional_starts = []
        mandatory_count = 0
        for region in re.split(r"(\[|\]|<[^<>]*:[1-9]\d*>)", markup):
            if region == "[":
                optional_starts.append(len(words))
            elif region == "]" and optional_starts:
                skips[optional_starts.pop()].add(len(words))
            elif wildcard := re.fullmatch(r"<[^<>]*:([1-9]\d*)>", region):
                end = len(words) + int(wildcard[1])
                for state in range(len(words) + 1, end):
                    skips[state].add(end)
                words += [None] * int(wildcard[1])
            elif re.search(r"[\]<>]", region):
                raise ValueError(f"the markup {region!r} is malformed")
            else:
                literal_words = (
                    region.encode().translate(PUNCTUATION_SPLIT_TABLE).split()
                )
                words += literal_words
                mandatory_count += 0 if optional_starts else len(literal_words)
        if optional_starts or not mandatory_count:
            raise ValueError(f"{markup!r} has an open region or no mandatory word")
        return cls(tuple(words), dict(skips), mandatory_count)

    def run(
        self, tokens: np.ndarray, word_ids: dict[bytes, int], doc_ends: np.ndarray
    ) -> np.ndarray:
        """Return the `(start, end)` span of each match not contained in another match.

        All partial matches (runs) advance together, one state at a time. `doc_ends` holds the end
        offset of each token's document. Each run is packed into one integer, with its start in the
        high 32 bits and its current position in the low 32 bits.
        """
        runs_by_state = defaultdict(list)
        for state in self._first_states():
            word = self.words[state]
            starts = (
                np.arange(len(tokens))
                if word is None
                else np.flatnonzero(tokens == word_ids[word])
            )
            runs_by_state[state + 1].append(starts << 32 | starts + 1)
        while (state := min(runs_by_state, default=len(self.words))) < len(self.words):
            runs = np.unique(np.concatenate(runs_by_state.pop(state)))
            word = self.words[state]
            if not len(runs):
                continue
            for target in self.skips.get(state, set()) - {state}:
                runs_by_state[target].append(runs)
            runs = runs[runs & 0xFFFFFFFF < doc_ends[runs >> 32]]
            if word is not None:
                runs = runs[tokens[runs & 0xFFFFFFFF] == word_ids[word]]
            runs_by_state[state + 1].append(runs + 1)
        starts, ends = np.divmod(
            np.concatenate([np.zeros(0, int), *runs_by_state[state]]), 2**32
        )
        spans = np.column_stack([starts, ends])[np.lexsort((-ends, starts))]
        return spans[np.diff(np.maximum.accumulate(spans[:, 1]), prepend=0) > 0]

    def _first_states(self) -> set[int]:
        reachable = {0}
        for state in sorted(self.skips):
            if state in reachable:
                reachable |= self.skips[state]
        return reachable


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add `n_words`, the template `matches`, their sorted `licenses` and the highest `score`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Every mandatory
    word must match exactly. Each match has a `start` and an exclusive `end` (zero-based word
    offsets), its `template` and `label`, and a `score` that approaches 1 as the mandatory word
    count grows. Matches of different templates may overlap or tie; they are sorted by start, end
    and template.

    Rows are scanned independently, so duplicate rows get the same result and there is no shuffle.
    Texts with no match, including null or empty texts, score 0. Long texts are scanned in full, in
    linear time. Empty input returns no rows, and existing columns with the output names are
    overwritten.
    """
    if not templates:
        raise ValueError("there are no templates to look for")
    automata = [Automaton.compile(template.markup) for template in templates]
    template_words = sorted(
        {word for automaton in automata for word in automaton.words if word}
    )
    word_ids = {word: word_id for word_id, word in enumerate(template_words)}
    template_fields = {
        "template": pa.array([template.name for template in templates]),
        "label": pa.array([template.label for template in templates]),
        "score": pa.array(
            [a.mandatory / (a.mandatory + _HALF_SCORE_WORD_COUNT) for a in automata]
        ),
    }

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
        vocabulary, vocab_indices = words.distinct()
        tokens = lookup_vocabulary_indices(
            pa.array(template_words, pa.large_binary()), vocabulary
        )[vocab_indices]
        doc_indices = words.owners()
        doc_ends = words.bounds[1:][doc_indices]
        spans_by_template = [
            automaton.run(tokens, word_ids, doc_ends) for automaton in automata
        ]
        template_indices = np.arange(len(spans_by_template)).repeat(
            [len(spans) for spans in spans_by_template]
        )
        spans = np.concatenate(spans_by_template)
        match_doc_indices = doc_indices[spans[:, 0]]
        start, end = spans.T - words.bounds[match_doc_indices]
        matches = records(
            start=start,
            end=end,
            **{k: v.take(template_indices) for k, v in template_fields.items()},
        )
        return records(
            n_words=words.counts(),
            matches=group_into_lists(matches, match_doc_indices, len(texts)),
        )

    matches = col("matches")
    summary = struct(
        sort_array(matches).alias("matches"),
        sort_array(array_distinct(matches["label"])).alias("licenses"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )
    return with_struct_fields(
        with_struct_fields(
            docs, map_texts(scan_batch, _SCAN_RESULT_SCHEMA, col("text")), once=True
        ),
        summary,
    )
