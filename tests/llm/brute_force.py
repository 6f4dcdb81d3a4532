"""Brute-force Python reference implementations of the corpus operators."""

import base64
import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import tiktoken
import xxhash

NULL_ID_SORT_KEY = math.inf
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Each entry is (secret type, regex, capture group to check, minimum length of that group).
SECRET_KINDS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def order(doc_id: int | None) -> float:
    return NULL_ID_SORT_KEY if doc_id is None else doc_id


def remove_duplicate_windows(docs: list[tuple], window_size: int) -> list[list[str]]:
    """Return each document's words after removing windows that also occur in a document with a smaller id."""
    tokenized_docs = [(order(doc_id), words(text)) for doc_id, text in docs]
    min_doc_ids = {}
    for doc_id, tokens in sorted(tokenized_docs, reverse=True):
        min_doc_ids |= {
            " ".join(tokens[i : i + window_size]): doc_id
            for i in range(len(tokens) - window_size + 1)
        }
    deduplicated = []
    for doc_id, tokens in tokenized_docs:
        starts = [
            i
            for i in range(len(tokens) - window_size + 1)
            if min_doc_ids[" ".join(tokens[i : i + window_size])] < doc_id
        ]
        removed = set().union(*(range(i, i + window_size) for i in starts))
        deduplicated.append([word for i, word in enumerate(tokens) if i not in removed])
    return deduplicated


def dropped_lines(docs: list[tuple], min_documents: int, depth: int = 2) -> list[list]:
    """Return the line numbers to drop from each document.

    A line is dropped if its template occurs in at least ``min_documents`` documents and also matches a line
    in a document with a smaller id.
    """
    lines = []
    for row_idx, (doc_id, text) in enumerate(docs):
        for line_no, line in enumerate((text or "").split("\n")):
            tokens = words(line)
            masked = [
                None if re.search("[0-9@/]", token) else token for token in tokens
            ]
            if re.search(r"[A-Za-z\x80-\U0010ffff]", "".join(filter(None, masked))):
                tokens = masked
            fields = list(enumerate(tokens))
            if tokens:
                lines.append(
                    (
                        row_idx,
                        order(doc_id),
                        line_no,
                        (len(tokens), *tokens[:depth]),
                        fields,
                    )
                )
    field_counts = Counter(
        (leaf, field) for *_, leaf, fields in lines for field in fields
    )
    lines_by_template = defaultdict(list)
    for row_idx, doc_id, line_no, leaf, fields in lines:
        sorted_counts = sorted(
            (field_counts[leaf, field] for field in fields), reverse=True
        )
        min_count = sorted_counts[-(-7 * len(fields) // 10) - 1]
        template = tuple(
            field for field in fields if field_counts[leaf, field] >= min_count
        )
        text_hash = int.from_bytes(
            xxhash.xxh64_digest(docs[row_idx][1].encode(), 42), signed=True
        )
        lines_by_template[leaf, template].append(
            (doc_id, text_hash, line_no, row_idx, fields)
        )
    recurring = defaultdict(list)
    for (leaf, template), members in sorted(
        lines_by_template.items(), key=lambda item: min(item[1])
    ):
        if len({doc_id for doc_id, *_ in members}) >= min_documents:
            recurring[leaf].append(template)
    assigned = defaultdict(list)
    for (leaf, line_template), members in lines_by_template.items():
        for doc_id, _, line_no, row_idx, fields in members:
            candidates = (
                [line_template] if line_template in recurring[leaf] else recurring[leaf]
            )
            overlaps = [len(set(template) & set(fields)) for template in candidates]
            if 10 * max(overlaps, default=0) >= 7 * len(fields):
                assigned[leaf, candidates[overlaps.index(max(overlaps))]].append(
                    (doc_id, row_idx, line_no)
                )
    dropped = [[] for _ in docs]
    for members in assigned.values():
        min_doc_id = min(doc_id for doc_id, *_ in members)
        for doc_id, row_idx, line_no in members:
            if doc_id > min_doc_id:
                dropped[row_idx].append(line_no)
    return [sorted(line_numbers) for line_numbers in dropped]


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def connected_components(nodes: list, edges: list[tuple]) -> dict:
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def cluster_near_duplicates(docs: list[tuple], max_distance: int = 2) -> list[tuple]:
    """Return each document's id, SimHash fingerprint and the smallest document id in its cluster."""
    simhashes = [fingerprint(text) for _, text in docs]
    edges = [
        (a, b)
        for a in set(simhashes)
        for b in set(simhashes)
        if a < b and (a ^ b).bit_count() <= max_distance
    ]
    components = connected_components(simhashes, edges)
    min_doc_ids = {}
    for (doc_id, _), simhash in sorted(
        zip(docs, simhashes), key=lambda pair: order(pair[0][0])
    ):
        min_doc_ids.setdefault(components[simhash], doc_id)
    return [
        (doc_id, simhash, min_doc_ids[components[simhash]])
        for (doc_id, _), simhash in zip(docs, simhashes)
    ]


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (secret_type, *match.span())
        for secret_type, pattern, group, min_length in SECRET_KINDS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def top_k_matches(queries: list[tuple], candidates: list[tuple], k: int) -> list[tuple]:
    """Return (query id, rank, candidate id, score) for each query's top ``k`` candidates by dot product.

    Both inputs are lists of (id, term-to-weight dict) pairs.
    """
    rows = []
    for query_id, query in queries:
        scored = [
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return rows


def find_contamination(
    docs: list[tuple], items: list[tuple], ngram_size: int
) -> list[tuple]:
    """Return each document's id, word count, matched word positions and matched benchmark item ids."""

    def normalize_words(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = normalize_words(text)
        for i in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            ngram_index[tokens[i : i + ngram_size]].add(item_id)
    rows = []
    widths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in docs:
        tokens = normalize_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for i in range(len(tokens) - width + 1):
                if tokens[i : i + width] in ngram_index:
                    hit_positions.update(range(i, i + width))
                    matched_ids |= ngram_index[tokens[i : i + width]]
        rows.append(
            (
                doc_id,
                len(tokens),
                sorted(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return rows


def group_conversations(turns: list[tuple]) -> dict[int | None, list[tuple[str, str]]]:
    """Group turns by conversation id into (role, text) pairs sorted by turn."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in turns:
        grouped[conv_id].append((order(turn), role or "", text or ""))
    return {
        conv_id: [(role, text) for _, role, text in sorted(conv_turns)]
        for conv_id, conv_turns in grouped.items()
    }


def conversation_digests(turns: list[tuple]) -> list[tuple]:
    rows = []
    for conv_id, conv_turns in group_conversations(turns).items():
        assistant_text = "".join(
            text for role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        rows.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return rows


def load_token_ranks(filename: str = "byte_bpe_50k.tiktoken") -> dict[bytes, int]:
    lines = Path(os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def build_reference_tokenizer(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "expected", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
