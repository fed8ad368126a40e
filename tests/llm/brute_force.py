"""Brute-force reference implementations of the operators in plain Python."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_TO_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items, n):
    return [tuple(items[start : start + n]) for start in range(len(items) - n + 1)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def positions_to_spans(positions):
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(run) for _, run in runs)]


def compute_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(ngrams(words, 3))
    repeated_positions = {
        i + j
        for i, trigram in enumerate(ngrams(words, 3))
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    char_count = sum(map(len, words))
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        len(words),
        char_count,
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        failed,
    )


def find_benchmark_hits(texts, benchmark_items, ngram_size=10):
    """Yield each text's words, matched word positions, and matching benchmark item ids."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for ngram in ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for text in texts:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        yield words, matched_positions, matched_ids


def find_duplicate_words(rows, ngram_size):
    """Yield each row's word positions covered by an n-gram that a lower-id document also has."""
    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in (
            ngrams(split_words(text), ngram_size) if doc_id is not None else ()
        ):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        doc_ngrams = (
            enumerate(ngrams(split_words(text), ngram_size))
            if doc_id is not None
            else ()
        )
        yield {
            i + j
            for i, ngram in doc_ngrams
            if min_doc_ids[ngram] < doc_id
            for j in range(ngram_size)
        }


def find_duplicate_lines(rows, ngram_size):
    """Yield each row's non-blank lines and the positions covered by a line n-gram seen earlier."""

    def get_nonblank_lines(text):
        return [line for line in (text or "").split("\n") if split_words(line)]

    first_occurrences = {}
    for doc_id, text in rows:
        for i, ngram in (
            enumerate(ngrams(get_nonblank_lines(text), ngram_size))
            if doc_id is not None
            else ()
        ):
            first_occurrences[ngram] = min(
                first_occurrences.get(ngram, (doc_id, i)), (doc_id, i)
            )
    for doc_id, text in rows:
        doc_ngrams = (
            enumerate(ngrams(get_nonblank_lines(text), ngram_size))
            if doc_id is not None
            else ()
        )
        duplicate_starts = (
            i for i, ngram in doc_ngrams if first_occurrences[ngram] < (doc_id, i)
        )
        yield get_nonblank_lines(text), {
            i + j for i in duplicate_starts for j in range(ngram_size)
        }


def jaccard_groups(rows, ngram_size=5, threshold_percent=80):
    """Return each row's id, distinct shingle count, and minimum id in its connected component."""
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text))
        shingle_sets.append(
            set(map(hash, ngrams(words, min(ngram_size, len(words)))))
            if words
            else set()
        )
    labels = {doc_id: doc_id for doc_id, _ in rows}
    valid_docs = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
        if doc_id is not None and shingles
    ]
    for (a, left), (b, right) in combinations(valid_docs, 2):
        intersection_size = len(left & right)
        if (
            100 * intersection_size
            >= threshold_percent * (len(left) + len(right) - intersection_size)
            and labels[a] != labels[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return [
        (doc_id, len(shingles), labels[doc_id])
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def personal_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value):
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
        )
        return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def deduplicate_conversations(turns):
    """Drop duplicate and prefix conversations; map each id to its (role, text) turns and count."""
    turns_by_id = defaultdict(set)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            sort_key = float("-inf") if turn is None else turn
            turns_by_id[conv_id].add(
                (sort_key, "unknown" if role is None else role, text or "")
            )
    conversations = {
        conv_id: tuple(t[1:] for t in sorted(rows))
        for conv_id, rows in sorted(turns_by_id.items())
    }
    prefixes = {
        messages[:length]
        for messages in conversations.values()
        for length in range(len(messages))
    }
    counts = Counter(conversations.values())
    first_ids = {}
    for conv_id, messages in conversations.items():
        first_ids.setdefault(messages, conv_id)
    return {
        conv_id: (messages, counts[messages])
        for messages, conv_id in first_ids.items()
        if messages not in prefixes
    }
