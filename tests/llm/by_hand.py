"""Plain Python reference implementations of the corpus operators, used to validate the Spark jobs."""

import html
import math
import os
import re
import string
import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import xxhash
from tokenizers import Tokenizer

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def windows(items: list, width: int) -> list[tuple]:
    return list(zip(*(items[offset:] for offset in range(width))))


class ReferenceTrigramModel:
    """Trigram model with interpolated absolute discounting and no rounding. Uses 0 for BOS and None for EOS."""

    def __init__(self, texts, discount: float, strength: float):
        self.discount = discount
        self.strength = strength
        self.after = defaultdict(Counter)
        for text in texts:
            tokens = [0, *words(text, lower=True), None]
            for i in range(1, len(tokens)):
                for context_length in range(min(i, 2) + 1):
                    self.after[tuple(tokens[i - context_length : i])][tokens[i]] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.after.items()}
        )

    def probability(self, context: tuple, token) -> float:
        counts = self.after[context]
        total = self.totals[context]
        if not context:
            return (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
        backoff_mass = (self.discount * len(counts) + self.strength) * self.probability(
            context[1:], token
        )
        return (max(counts[token] - self.discount, 0) + backoff_mass) / (
            total + self.strength
        )

    def scores(self, text) -> tuple[int, int, float, float]:
        tokens = [0, *words(text, lower=True), None]
        unigram_logp = sum(
            math.log10(self.probability((), token)) for token in tokens[1:]
        )
        contexts = (tuple(tokens[max(i - 2, 0) : i]) for i in range(1, len(tokens)))
        trigram_logp = sum(
            math.log10(self.probability(context, token))
            for context, token in zip(contexts, tokens[1:])
        )
        return (
            len(tokens) - 1,
            sum(token in self.after[()] for token in tokens[1:]),
            unigram_logp,
            trigram_logp,
        )


def chunk_documents(
    docs, max_tokens: int = 2048, tokenizer_file: str = "word_bpe_49k.json"
) -> list[tuple]:
    """Tokenise each document in full and return (doc_id, piece, start, length, crc32) for each chunk."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{tokenizer_file}")
    chunks = []
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    return sorted(chunks)


def best_fit_decreasing(lengths, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def remove_repeated_spans(docs, width: int = 20) -> list[tuple]:
    """Return (doc_id, n_words, n_removed, deduplicated text) for each document."""
    first_seen, results = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        tokens, removed = words(text), set()
        for start, window in enumerate(windows(tokens, width)):
            if first_seen.setdefault(window, (doc_id, start)) < (doc_id, start):
                removed.update(range(start, start + width))
        results.append(
            (
                doc_id,
                len(tokens),
                len(removed),
                " ".join(w for i, w in enumerate(tokens) if i not in removed),
            )
        )
    return results


def compute_simhash(text) -> int:
    tokens = words(text, lower=True)
    shingles = windows(tokens, min(len(tokens), 3))
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node |= dict.fromkeys(
                component_by_node[b], component_by_node[a]
            )
    return {node: min(members) for node, members in component_by_node.items()}


def group_by_hamming_distance(
    hashes: dict[int, int], max_distance: int
) -> dict[int, int]:
    ids = np.array(list(hashes))
    values = np.array(list(hashes.values()), np.uint64)
    edges = (
        (a, b)
        for a, value in hashes.items()
        for b in ids[np.bitwise_count(values ^ value) <= max_distance].tolist()
    )
    return components(hashes, edges)


def find_pattern_spans(text) -> list[tuple[str, int, int]]:
    assignment = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_quality_counts(text) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 8))
    repeated = {
        i + offset
        for i, window in enumerate(windows(tokens, 8))
        if counts[window] > 1
        for offset in range(8)
    }
    failed = len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from `passage` to any substring of `text`, evaluating the full DP table."""
    text_codes = np.array(list(map(ord, text)))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.append(
            costs[0] + 1,
            np.minimum(costs[:-1] + (text_codes != ord(char)), costs[1:] + 1),
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


def find_leaked_passages(item: str, text: str) -> list[tuple[int, int]]:
    """Return (offset, minimum edit distance) for passages of `item` found in `text` with at most 10% edits.

    A passage is 50 to 99 characters long, or the whole item if it has fewer than 50.
    """
    min_length, matches = min(len(item), 50), {}
    item_codes, text_codes = (
        np.array(list(map(ord, characters))) for characters in (item, text)
    )
    offsets = np.arange(len(item) - min_length + 1)
    positions = np.arange(len(text) + 1)
    costs = np.zeros((len(offsets), len(positions)), int)
    for length in range(1, min(len(item), 99) + 1):
        offsets = offsets[: len(item) - length + 1]
        costs = costs[: len(item) - length + 1]
        mismatches = text_codes != item_codes[offsets + length - 1, None]
        costs = np.hstack(
            [costs[:, :1] + 1, np.minimum(costs[:, :-1] + mismatches, costs[:, 1:] + 1)]
        )
        costs = np.minimum.accumulate(costs - positions, axis=1) + positions
        for offset in (
            offsets[costs.min(axis=1) <= length // 10] if length >= min_length else ()
        ):
            matches.setdefault(int(offset), int(costs[offset].min()))
    return sorted(matches.items())


def extract_article_text(page_html: str | None) -> str:
    """Extract the text of a page's single article element, which must contain only headings and paragraphs."""
    body = (page_html or "").partition("<article>")[2].partition("</article>")[0]
    blocks = (
        " ".join(html.unescape(block).split())
        for block in re.split("</?(?:p|h1)>", re.sub("<br?>", "", body))
    )
    return "\n".join(filter(None, blocks))
