"""Naive pure-Python reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations


def sha256_hex(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def connected_components(nodes, links) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in links:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def common_line_report(texts: dict) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    docs_by_line = defaultdict(set)
    for doc_id in lines_by_doc:
        for line in lines_by_doc[doc_id]:
            docs_by_line[normalize(line)].add(doc_id)
    canonical_docs = {
        k: max(ids) for k, ids in docs_by_line.items() if len(k) >= 40 and len(ids) >= 5
    }
    rows = []
    for doc_id, lines in lines_by_doc.items():
        retained = [
            line
            for line in lines
            if canonical_docs.get(normalize(line), doc_id) == doc_id
        ]
        rows.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained),
                sha256_hex("\n".join(retained)),
            )
        )
    return rows


def secret_report(texts: dict) -> list[tuple]:
    """Return only the report columns that are determined by the fixed regex patterns."""
    keyword_pattern = "(?ai:(password|passwd|secret|token|api_?key))"
    patterns = [
        (
            "assign",
            keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    rows = []
    for doc_id, text in texts.items():
        spans = [
            (kind, *match.span())
            for kind, pattern, group, min_length in patterns
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        spans.sort(key=lambda span: span[1])
        counts = Counter(kind for kind, _, _ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        rows.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                sha256_hex(serialized),
            )
        )
    return rows


def contamination_report(texts: dict, items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - 9, 1)):
                items_by_ngram[words[start : start + 10]].add(item_id)
    widths = set(map(len, items_by_ngram))
    rows = []
    for doc_id, text in texts.items():
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := items_by_ngram.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids.update(
                        str(item_id) for item_id in item_ids if item_id is not None
                    )
        serialized = ",".join(sorted(matched_ids))
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                sha256_hex(serialized),
                bool(hit_positions),
            )
        )
    return rows


def near_vector_report(vectors: list[tuple], threshold: float = 0.93) -> list[tuple]:
    unit_vectors = [
        (vec_id, [x / math.hypot(*vector) for x in vector], (label, len(vector)))
        for vec_id, vector, label in vectors
        if label is not None
        and any(vector or ())
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    links = [
        (a, b)
        for (a, u, block_a), (b, v, block_b) in combinations(unit_vectors, 2)
        if block_a == block_b and sum(x * y for x, y in zip(u, v)) >= threshold
    ]
    degrees = Counter(node for link in links for node in link)
    components = connected_components([vec_id for vec_id, _, _ in vectors], links)
    return [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in components.items()
    ]


def shingles(text: str | None) -> set:
    words = tuple(ascii_lower(text).encode().split())
    return {words[start : start + 5] for start in range(max(len(words) - 4, 1))} - {()}


def similar_pairs(texts: dict, threshold_pct: int = 80) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    docs_by_shingle = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            docs_by_shingle[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in docs_by_shingle.values() for pair in combinations(ids, 2)
    )
    return [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]


def near_duplicate_report(texts: dict, threshold_pct: int = 80) -> list[tuple]:
    components = connected_components(texts, similar_pairs(texts, threshold_pct))
    return [
        (doc_id, len(shingles(text)), components[doc_id])
        for doc_id, text in texts.items()
    ]


def repeats(texts: dict, length: int) -> list[tuple]:
    """Remove repeated substrings; return each document's ID, removed spans and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def hash_windows(text: bytes):
        return (
            hash(text[start : start + length])
            for start in range(len(text) - length + 1)
        )

    counts = Counter(
        window_hash for text in encoded.values() for window_hash in hash_windows(text)
    )
    rows = []
    for doc_id, text in encoded.items():
        mask = bytearray(len(text))
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        rows.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, masked in zip(text, mask) if not masked),
            )
        )
    return rows


def repeat_report(texts: dict) -> list[tuple]:
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in texts.items()}
    return [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained),
            len(spans),
            sha256_hex(retained),
        )
        for doc_id, spans, retained in repeats(texts, 400)
    ]
