"""Brute-force reference implementations of the operators."""

import collections
import hashlib
import math
import re

import xxhash

from tests.llm.corpus import lower, plain_words, split_on_whitespace


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def word_ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def compute_text_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = collections.Counter(word_ngrams(words, 5))
    starts = [
        start for start, ngram in enumerate(word_ngrams(words, 5)) if counts[ngram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in starts for offset in range(5)}),
    )


def strip_boilerplate(rows: list[tuple], min_sites: int) -> list[tuple]:
    """Return the ID, cleaned text and removed line indices for each `(doc_id, text, site)`."""
    sites_by_line = collections.defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").encode().split(b"\n"):
            sites_by_line[line.strip()].add(site)
    sites_by_line[b""] = set()
    result = []
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        drop_mask = [
            len(sites_by_line[line.encode().strip()]) >= min_sites for line in lines
        ]
        cleaned = "\n".join(line for line, drop in zip(lines, drop_mask) if not drop)
        result.append(
            (doc_id, text and cleaned, [i for i, drop in enumerate(drop_mask) if drop])
        )
    return result


def find_overlaps(texts: list, items: list[tuple], window: int = 10) -> list[tuple]:
    """Return each text's word count, matched word positions and matched benchmark item IDs."""
    ids_by_ngram = collections.defaultdict(set)
    for item_id, item in items:
        if words := plain_words(item):
            for ngram in word_ngrams(words, min(window, len(words))):
                ids_by_ngram[ngram].add(item_id)
    result = []
    ngram_sizes = set(map(len, ids_by_ngram))
    for words in map(plain_words, texts):
        positions, item_ids = set(), set()
        for size in ngram_sizes:
            for start, ngram in enumerate(word_ngrams(words, size)):
                if ngram in ids_by_ngram:
                    positions.update(range(start, start + size))
                    item_ids |= ids_by_ngram[ngram]
        result.append((len(words), sorted(positions), sorted(item_ids - {None})))
    return result


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_on_whitespace(lower(text))
    shingles = word_ngrams(words, min(shingle_size, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def groups(fingerprints: list[int], max_distance: int) -> dict[int, frozenset]:
    """Map each fingerprint to its connected component, linking pairs within `max_distance` bits."""
    unvisited, components = set(fingerprints), {}
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                fp
                for fp in unvisited
                if ((fp ^ member) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        components |= dict.fromkeys(component, frozenset(component))
    return components


def near_duplicates(rows: list[tuple], max_distance: int = 2) -> list[tuple]:
    """Return the ID, unsigned fingerprint and component's minimum ID for each `(doc_id, text)`."""
    hashed_docs = [(doc_id, simhash(text)) for doc_id, text in rows]
    components = groups([fingerprint for _, fingerprint in hashed_docs], max_distance)
    doc_ids = collections.defaultdict(set)
    for doc_id, fingerprint in hashed_docs:
        doc_ids[components[fingerprint]] |= {doc_id} - {None}
    return [
        (doc_id, fp, min(doc_ids[components[fp]], default=None))
        for doc_id, fp in hashed_docs
    ]


def tokenize(text: str | None) -> list[str]:
    return [*split_on_whitespace(lower(text)), ""]


class SuffixTree:
    """N-gram language model with recursive backoff. The empty token marks text boundaries."""

    def __init__(self, texts, depth=0, least=8, smoothing=20.0, min_divergence=5.0):
        self.depth, self.smoothing = depth, smoothing
        self.counts = collections.Counter(
            (token,) for text in texts for token in tokenize(text)
        )
        self.size = sum(self.counts.values())
        self.mass = self.size + 0.5 * (len(self.counts) + 1)
        self.listed = {}
        for order in range(2, depth + 2):
            ngram_counts = collections.Counter(
                g for t in texts for g in word_ngrams(["", *tokenize(t)], order)
            )
            self.counts.update(ngram_counts)
            counts_by_context = collections.defaultdict(dict)
            for (*context, token), count in ngram_counts.items():
                if count >= least:
                    counts_by_context[tuple(context)][token] = count
            for context, token_counts in counts_by_context.items():
                outcomes = [
                    (n, self.chance(context[1:], token))
                    for token, n in token_counts.items()
                ]
                total = self.counts[context]
                residual = total - sum(token_counts.values()), 1 - sum(
                    prob for _, prob in outcomes
                )
                divergence = sum(
                    n * math.log(n / total / p) for n, p in [*outcomes, residual] if n
                )
                if divergence >= min_divergence * len(token_counts):
                    self.listed[context] = token_counts, residual

    def chance(self, context: tuple, token: str) -> float:
        if not context:
            return (self.counts[token,] + 0.5) / self.mass
        backoff_prob = self.chance(context[1:], token)
        if context not in self.listed:
            return backoff_prob
        token_counts, (residual_count, residual_prob) = self.listed[context]
        count = token_counts.get(token, residual_count * backoff_prob / residual_prob)
        return (count + self.smoothing * backoff_prob) / (
            self.counts[context] + self.smoothing
        )

    def scores(self, text: str | None) -> tuple:
        """Return total and known token counts, then unigram and full-model log10 probabilities."""
        tokens = ["", *tokenize(text)]
        contexts = [
            tuple(tokens[max(0, i - self.depth) : i]) for i in range(1, len(tokens))
        ]
        return (
            len(tokens) - 1,
            sum(self.counts[token,] > 0 for token in tokens[1:]),
            sum(math.log10(self.chance((), token)) for token in tokens[1:]),
            sum(math.log10(self.chance(*pair)) for pair in zip(contexts, tokens[1:])),
        )


def _digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(_digits(match)) <= 19 and _passes_luhn(_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_digits(match)) <= 15,
    ),
}


def personal_data(text: str | None) -> list[tuple]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
