"""Brute-force reference implementations used to verify the operators."""

import math
import os
import re
import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from hashlib import sha256
from itertools import groupby, pairwise
from urllib.parse import unquote

import numpy as np
import tiktoken
import tokenizers
import xxhash

from orderlens.llm.bpe import read_ranks
from orderlens.llm.queries import PACKING_TOKENIZER_FILE, VOCABULARY_FILE

Texts = Sequence[tuple[int | None, str | None]]

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Secret kind -> (regex, capture group to measure, minimum group length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


@cache
def library_encoding(file_name: str = VOCABULARY_FILE) -> tiktoken.Encoding:
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], file_name))
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def contamination(docs: Texts, items: Texts, window: int = 10) -> list[tuple]:
    """Return (doc_id, word count, matched word count, sorted benchmark item ids) for each document."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(tokens := words(text)) - window + 1, bool(tokens))):
            ngram_index[tokens[start : start + window]].add(item_id)
    lengths = set(map(len, ngram_index))
    results = []
    for doc_id, text in docs:
        tokens = words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if (ngram := tokens[start : start + length]) in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        results.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def remove_common_lines(
    docs: Texts, min_documents: int, reference_docs: Texts | None = None
) -> list[tuple]:
    """Return (doc_id, line count, dropped line indices, cleaned text), counting in ``reference_docs`` if given."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs if reference_docs is None else reference_docs:
        for line in lower(text).split("\n"):
            doc_ids_by_line[line.strip(WHITE_SPACE)].add(doc_id)
    common_lines = {
        key for key, ids in doc_ids_by_line.items() if key and len(ids) >= min_documents
    }
    results = []
    for doc_id, text in docs:
        lines = [
            (line, lower(line).strip(WHITE_SPACE) in common_lines)
            for line in (text or "").split("\n")
        ]
        dropped = [i for i, (_, is_common) in enumerate(lines) if is_common]
        results.append(
            (
                doc_id,
                len(lines),
                dropped,
                "\n".join(line for line, is_common in lines if not is_common),
            )
        )
    return results


def simhash(text: str | None, shingle_words: int = 3) -> int:
    tokens = re.findall(f"[^{WHITE_SPACE}]+", lower(text))
    starts = range(max(len(tokens) - shingle_words + 1, bool(tokens)))
    hashes = [
        xxhash.xxh64(
            " ".join(tokens[i : i + shingle_words]).encode(), seed=42
        ).intdigest()
        for i in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in parent}


def cluster_fingerprints(
    fingerprints: Iterable[int], max_distance: int
) -> dict[int, int]:
    distinct = sorted(set(fingerprints))
    bits = np.array([fingerprint % 2**64 for fingerprint in distinct], np.uint64)
    edges = (
        (fingerprint, distinct[j])
        for i, fingerprint in enumerate(distinct)
        for j in np.flatnonzero(np.bitwise_count(bits[:i] ^ bits[i]) <= max_distance)
    )
    return components(distinct, edges)


def find_near_duplicates(docs: Texts) -> list[tuple]:
    """Return (doc_id, unsigned fingerprint, component_id) for each document."""
    rows = [(doc_id, simhash(text)) for doc_id, text in docs]
    roots = cluster_fingerprints((fingerprint for _, fingerprint in rows), 3)
    doc_ids_by_root = defaultdict(list)
    for doc_id, fingerprint in rows:
        doc_ids_by_root[roots[fingerprint]] += [] if doc_id is None else [doc_id]
    min_doc_ids = {
        root: min(members, default=None) for root, members in doc_ids_by_root.items()
    }
    return [
        (doc_id, fingerprint, min_doc_ids[roots[fingerprint]])
        for doc_id, fingerprint in rows
    ]


def find_pattern_secrets(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def deduplicate_substrings(docs: Texts, window: int = 50) -> list[tuple]:
    """Return (doc_id, deduplicated bytes, removed spans) for each document."""
    results = [
        (None, (text or "").encode(), []) for doc_id, text in docs if doc_id is None
    ]
    docs_with_id = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in docs if doc_id is not None
    )
    seen = set()
    for doc_id, rows in groupby(docs_with_id, key=lambda row: row[0]):
        doc_substrings = set()
        for _, data in rows:
            duplicate_mask = bytearray(len(data))
            for start in range(len(data) - window + 1):
                doc_substrings.add(substring := data[start : start + window])
                if substring in seen:
                    duplicate_mask[start : start + window] = b"\1" * window
            deduplicated = b"".join(
                data[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
            )
            results.append(
                (
                    doc_id,
                    deduplicated,
                    [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
                )
            )
        seen |= doc_substrings
    return results


def quantized(rows: Iterable[tuple], scale: int = 1024) -> list[tuple[int, list[int]]]:
    return [
        (vec_id, [math.floor(scale * x) for x in vector])
        for vec_id, vector in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def top_k(queries: Sequence[tuple], candidates: Sequence[tuple], k: int) -> list[tuple]:
    """Return (query_id, rank, vec_id, score) for each query's top ``k`` candidates by dot product."""
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vec)), vec_id)
            for vec_id, vec in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def feature_buckets(
    text: str | None, n_buckets: int = 10_000, max_ngram: int = 2
) -> list[int]:
    tokens = words(text)
    ngrams = (
        tokens[i : i + length]
        for length in range(1, max_ngram + 1)
        for i in range(len(tokens) - length + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]


def importance_sample(
    docs: Texts, target: Iterable[str | None], percent: int = 25, min_words: int = 20
) -> list[tuple]:
    """Return (doc_id, word count, feature count, weight, score, rank) for each document."""
    features = [feature_buckets(text) for _, text in docs]
    corpus_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in target for bucket in feature_buckets(text)
    )
    corpus_size = corpus_counts.total() + 10_000
    target_size = target_counts.total() + 10_000
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1) * corpus_size / ((count + 1) * target_size)
            )
        )
        for bucket, count in corpus_counts.items()
    }
    rows = []
    for (doc_id, text), buckets in zip(docs, features, strict=True):
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        id_hash = int(digest(f"7:{'' if doc_id is None else doc_id}")[:8], 16)
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        rows.append([doc_id, len(words(text)), len(buckets), weight, score, None])
    eligible = sorted(
        (row for row in rows if row[1] >= min_words),
        key=lambda row: (-row[4], row[0] is None, *row[:2]),
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[5] = rank
    return list(map(tuple, rows))


@cache
def library_tokenizer(special_as_text: bool = False) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER_FILE)
    )
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


def token_pieces(
    docs: Texts, max_tokens: int, special_as_text: bool = False
) -> list[tuple]:
    """Tokenize and split each document, returning (doc_id, piece, start, length, packed ids) for each piece."""
    rows = []
    for doc_id, text in docs:
        ids = [
            *library_tokenizer(special_as_text)
            .encode(text or "", add_special_tokens=False)
            .ids,
            2,
        ]
        for piece, end in enumerate(reversed(range(len(ids), 0, -max_tokens))):
            piece_ids = ids[max(end - max_tokens, 0) : end]
            rows.append(
                (
                    doc_id,
                    piece,
                    end - len(piece_ids),
                    len(piece_ids),
                    np.array(piece_ids, "<u4").tobytes(),
                )
            )
    return rows


def best_fit_loads(lengths: Iterable[int], capacity: int) -> list[int]:
    """Pack pieces one at a time using best-fit decreasing and return the sorted bin loads."""
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        if best_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_load)] += length
    return sorted(loads)


def sequence_loads(placements: Iterable[tuple[int, int, int]]) -> list[int]:
    """Return sorted sequence loads from (sequence_id, offset, length) rows, asserting contiguous ids and offsets."""
    loads = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)


def product_quantize(
    vectors: Sequence[tuple], n_subspaces: int, k: int, n_iter: int
) -> tuple[list[tuple], np.ndarray]:
    """Return (vec_id, code, error) for each (vec_id, integer vector), along with the codebooks."""
    rows = sorted(vectors, key=lambda row: (row[0] is None, row))
    dim = max(math.ceil(max(len(vec) for _, vec in rows) / n_subspaces), 1)
    subvectors = np.array(
        [vec + [0] * (n_subspaces * dim - len(vec)) for _, vec in rows]
    ).reshape(-1, n_subspaces, dim)
    codebooks = subvectors[:k].swapaxes(0, 1).copy()
    codes = []
    errors = 0
    for points, codebook in zip(subvectors.swapaxes(0, 1), codebooks, strict=True):
        for _ in range(n_iter):
            nearest = nearest_centres(points, codebook)
            for index in set(nearest):
                codebook[index] = points[nearest == index].sum(
                    axis=0
                ) // np.count_nonzero(nearest == index)
        codes.append(nearest_centres(points, codebook))
        errors += ((points - codebook[codes[-1]]) ** 2).sum(axis=1)
    encoded_rows = zip(rows, np.transpose(codes).tolist(), errors.tolist(), strict=True)
    return [
        (vec_id, bytes(code), error) for (vec_id, _), code, error in encoded_rows
    ], codebooks


def url_verdict(
    url: str | None,
    rules: Iterable[tuple],
    strict_terms: Iterable[str],
    soft_terms: dict[str, float],
) -> tuple:
    """Return (host, path, matched rule, verdict) for a URL."""
    address = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = address.partition("/")
    host, path = lower(host), slash + rest
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    if matching_rules:
        return host, path, *max(matching_rules, key=lambda rule: len(rule[0]))
    url_tokens = {
        "".join(run) for _, run in groupby(unquote(url or "").lower(), str.isalpha)
    }
    weights = [weight for term, weight in soft_terms.items() if term in url_tokens]
    is_blocked = (
        url_tokens.intersection(strict_terms) or len(weights) >= 2 and sum(weights) >= 2
    )
    return host, path, None, "block" if is_blocked else "allow"


def quality_score(weights: Sequence[np.ndarray], text: str | None) -> float:
    """Run the network's forward pass, one 128-byte chunk and one filter position at a time."""
    embedding, filters, hidden, hidden_bias, output, (output_bias,) = (
        layer.astype(float) for layer in weights
    )
    data = (text or "").encode()
    logits = []
    chunk_weights = []
    for start in range(0, max(len(data), 1), 128):
        chunk_bytes = data[start : start + 131]
        padded = (*chunk_bytes, *[256] * (131 - len(chunk_bytes)))
        seen = set()
        n_repeats = 0
        embedded = embedding[list(padded)]
        for pos in range(131):
            n_repeats += (
                pos < min(len(chunk_bytes), 128) and padded[pos : pos + 4] in seen
            )
            seen.add(padded[pos : pos + 4])
            embedded[pos, 0] = n_repeats / 32
        conv_windows = np.array([embedded[pos : pos + 4].ravel() for pos in range(128)])
        logits.append(
            np.tanh((conv_windows @ filters.T).max(axis=0) @ hidden + hidden_bias)
            @ output
        )
        chunk_weights.append(min(max(len(chunk_bytes), 1), 128))
    return 1 / (1 + math.exp(-np.average(logits, weights=chunk_weights) - output_bias))


@cache
def _ngram_bucket(ngram: str) -> int:
    hashed = 0
    for char in ngram:
        hashed = (hashed + ord(char)) * 0x9E3779B1 % 2**32
    return hashed >> 15


def ngram_buckets(text: str | None) -> list[int]:
    """Hash each character 1- to 3-gram of the text's lowercased words into one of 2 ** 17 buckets."""
    normalized = "".join(
        char.lower()[0] if char.isalpha() else " " for char in text or ""
    )
    padded = " " + "".join(f"{word} " for word in normalized.split())
    ngrams = (
        padded[i : i + length]
        for length in (1, 2, 3)
        for i in range(len(padded) - length + 1)
    )
    return [_ngram_bucket(ngram) for ngram in ngrams if ngram != " "]


def naive_bayes(
    texts: Sequence[str | None], labels: Sequence[str | None]
) -> list[tuple[str, float]]:
    """Train on texts with a non-null label and return the most likely label and its posterior for every text."""
    features = list(map(ngram_buckets, texts))
    classes = sorted(set(labels) - {None})
    counts = np.zeros((len(classes), 2**17))
    for buckets, label in zip(features, labels, strict=True):
        if label is not None:
            np.add.at(counts[classes.index(label)], buckets, 1)
    log_likelihoods = np.log(
        0.99 * counts / counts.sum(axis=1, keepdims=True).clip(1) + 0.01 / 2**17
    )
    log_priors = np.log([labels.count(name) for name in classes])
    results = []
    for buckets in features:
        joint = log_priors + log_likelihoods[:, buckets].sum(axis=1)
        results.append(
            (classes[joint.argmax()], 1 / np.exp(joint - joint.max()).sum())
            if buckets
            else ("und", 0.0)
        )
    return results


def markov_log_ratios(
    samples: Iterable[tuple[str, bool]], weights: Sequence[float]
) -> dict[tuple[str, str], float]:
    """Return each character bigram's log-likelihood ratio between random and ordinary tokens."""
    char_classes = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "+/_-",
    )
    alphabet = "".join(char_classes)
    counts = {True: Counter(), False: Counter()}
    for token, is_random in samples:
        counts[is_random].update(pairwise(token))

    @cache
    def count(label: bool, prev_chars: str, curr_chars: str) -> int:
        return sum(
            counts[label][prev, curr] for prev in prev_chars for curr in curr_chars
        )

    def transition_prob(label: bool, prev: str, curr: str) -> float:
        prev_cls, curr_cls = (
            next(chars for chars in char_classes if char in chars)
            for char in (prev, curr)
        )
        p_class = (count(label, prev_cls, curr_cls) / len(curr_cls) + 1) / (
            count(label, prev_cls, alphabet) + len(alphabet)
        )
        p_char = (count(label, prev, curr) + p_class) / (
            count(label, prev, alphabet) + 1
        )
        return np.dot(weights, [p_char, p_class, 1 / len(alphabet)])

    pairs = [(prev, curr) for prev in alphabet for curr in alphabet]
    return {
        pair: math.log(transition_prob(True, *pair) / transition_prob(False, *pair))
        for pair in pairs
    }


def find_random_secrets(
    text: str | None, log_ratios: dict, threshold: float
) -> list[tuple[str, int, int]]:
    return [
        ("random", *match.span())
        for match in re.finditer("[A-Za-z0-9+/_-]{16,}", text or "")
        if not re.fullmatch("AKIA[A-Z0-9]{14,}|[0-9a-f]+", match[0])
        and np.mean([round(log_ratios[pair], 4) for pair in pairwise(match[0])])
        >= threshold
    ]
