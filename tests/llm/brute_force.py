"""Brute-force reference implementations that operate on lists of `(id, text)` tuples."""

import hashlib
import os
import re
import string
import struct
import zlib
from collections import Counter
from itertools import combinations, groupby

import regex
from tokenizers import Tokenizer

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_LICENCE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_SECRET_RULES = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.I | re.A), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_ngrams(words: list, n: int) -> list[tuple]:
    return list(zip(*(words[start:] for start in range(n))))


def min_edit_distance(pattern, text) -> int:
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for text_symbol in text:
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != text_symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def find_benchmark_leaks(
    docs, items, max_edit_rate: float = 0.2, min_words: int = 5
) -> list[tuple]:
    def normalize_words(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    patterns = [
        (item_id, normalize_words(text))
        for item_id, text in set(items)
        if len(normalize_words(text)) >= min_words
    ]
    leaks = []
    for doc_id, text in docs:
        words = normalize_words(text)
        doc_bigrams = set(make_ngrams(words, 2))
        for item_id, pattern in patterns:
            max_edits = int(len(pattern) * max_edit_rate)
            # Prefilter on bigrams: each edit changes at most two of the item's bigrams.
            if (
                sum(bigram not in doc_bigrams for bigram in make_ngrams(pattern, 2))
                <= 2 * max_edits
            ):
                if (edits := min_edit_distance(pattern, words)) <= max_edits:
                    leaks.append((doc_id, item_id, len(pattern), edits))
    return leaks


def find_licence_mentions(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )
    mentions = [
        (start, label)
        for phrase, label in _LICENCE_LABELS.items()
        for start, ngram in enumerate(make_ngrams(words, phrase.count(" ") + 1))
        if " ".join(ngram) == phrase
    ]
    starts = [start for start, _ in mentions]
    labels = sorted({label for _, label in mentions})
    start_range = min(starts, default=None), max(starts, default=None)
    return len(words), len(mentions), *start_range, ",".join(labels)


def url_verdict(url: str | None, rules=URL_RULES) -> tuple:
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    path, host = re.split("[?#]", after_scheme[len(host) :])[0], host.translate(
        _ASCII_LOWERCASE_TABLE
    )
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def duplicate_groups(docs, shingle_size: int, threshold_percent: int) -> list[tuple]:
    docs = [(doc_id, text or "") for doc_id, text in docs]
    distinct_docs = sorted(set(docs), key=lambda row: (row[0] is not None, row[0] or 0))
    shingle_sets = []
    for _, text in distinct_docs:
        words = split_words(text.translate(_ASCII_LOWERCASE_TABLE))
        shingle_sets.append(set(make_ngrams(words, min(shingle_size, len(words)))))
    roots = list(range(len(distinct_docs)))
    for a, b in combinations(range(len(distinct_docs)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            min_size
            and roots[a] != roots[b]
            and 100 * min_size >= threshold_percent * max_size
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                min_root, max_root = sorted((roots[a], roots[b]))
                roots = [min_root if root == max_root else root for root in roots]
    results_by_doc = {
        row: (row[0], len(shingle_sets[i]), distinct_docs[roots[i]][0], roots[i] == i)
        for i, row in enumerate(distinct_docs)
    }
    return [results_by_doc[row] for row in docs]


def secret_spans(text: str | None, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in _SECRET_RULES.items()
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def count_secrets(text: str | None) -> tuple:
    spans = secret_spans(text, whole_matches=True)
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    counts = Counter(kind for kind, _, _ in spans)
    return (
        *(counts[kind] for kind in _SECRET_RULES),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def compute_text_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = make_ngrams(words, 8)
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def get_tokenizer_path(file_name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def split_into_token_chunks(
    docs, chunk_size: int = 2048, tokenizer_file: str = "word_bpe_49k.json"
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    chunks = []
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), chunk_size):
            chunk = token_ids[start : start + chunk_size]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            chunks.append((doc_id, start // chunk_size, start, len(chunk), checksum))
    return chunks


def remove_repeated_spans(docs, min_length: int, keep_first: bool) -> list[tuple]:
    """Return `(id, byte length, removed spans, kept bytes)` per document; `docs` must be in corpus order."""
    texts = [(text or "").encode() for _, text in docs]

    def hash_windows(text: bytes):
        return (
            hash(text[i : i + min_length]) for i in range(len(text) - min_length + 1)
        )

    hash_counts = Counter(h for text in texts for h in hash_windows(text))
    seen = set()
    results = []
    for (doc_id, _), text in zip(docs, texts):
        removal_mask = bytearray(len(text))
        for start, window_hash in enumerate(hash_windows(text)):
            if hash_counts[window_hash] > 1:
                if window_hash in seen or not keep_first:
                    removal_mask[start : start + min_length] = b"\1" * min_length
                seen.add(window_hash)
        removed_spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                len(text),
                removed_spans,
                bytes(b for b, is_removed in zip(text, removal_mask) if not is_removed),
            )
        )
    return results


def assert_contiguous(placements: list[tuple[int, int, int]], capacity: int) -> int:
    """Assert that `(sequence, offset, length)` rows are contiguous and fit the capacity; return the sequence count."""
    for _, chunks in groupby(sorted(placements), key=lambda chunk: chunk[0]):
        next_offset = 0
        for _, offset, length in chunks:
            assert offset == next_offset
            next_offset += length
        assert next_offset <= capacity
    return len({sequence for sequence, _, _ in placements})
