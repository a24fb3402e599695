"""Brute-force reference implementations of the operators. Each takes (doc_id, text) rows."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def positions_to_spans(positions):
    """Merge consecutive positions into half-open (start, end) spans."""
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def contamination(rows, items, width=10):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            item_ids_by_ngram[words[start : start + width]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        yield doc_id, len(words), len(hit_positions), positions_to_spans(
            hit_positions
        ), sorted(matched_ids - {None})


def repeated_passages(rows, length=200):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[start : start + length]
        for _, data in texts
        for start in range(len(data) - length + 1)
    )
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                mask[start : start + length] = b"\1" * length
        cleaned = bytes(byte for byte, masked in zip(data, mask) if not masked)
        yield doc_id, len(data), positions_to_spans(
            pos for pos, masked in enumerate(mask) if masked
        ), sum(mask), cleaned


def shingles(text, width):
    words = tuple(split_on_whitespace(ascii_lower(text)))
    return {
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def near_duplicate_groups(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    parents = {doc_id: doc_id for doc_id, _ in rows}

    def find_root(doc_id):
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    inverted_index = defaultdict(list)
    for i, doc_shingles in enumerate(shingle_sets):
        if rows[i][0] is not None:
            for j, overlap in Counter(
                j for shingle in doc_shingles for j in inverted_index[shingle]
            ).items():
                if overlap >= Fraction(str(threshold)) * (
                    len(doc_shingles) + len(shingle_sets[j]) - overlap
                ):
                    low, high = sorted([find_root(rows[i][0]), find_root(rows[j][0])])
                    parents[high] = low
            for shingle in doc_shingles:
                inverted_index[shingle].append(i)
    return [
        (doc_id, len(doc_shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for (doc_id, _), doc_shingles in zip(rows, shingle_sets)
    ]


def base_measurements(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        curr_row = [i]
        for j, right_char in enumerate(right):
            curr_row.append(
                min(
                    curr_row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def duplicate_lines(rows, max_edits, min_chars):
    """Yield each duplicate line's location, earliest match and edit distance. Assumes unique document IDs."""
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    lines = [
        (doc_id, line_no, line)
        for doc_id, text in sorted_rows
        for line_no, line in enumerate((text or "").split("\n"))
        if split_on_whitespace(line)
    ]
    for index, (doc_id, line_no, line) in enumerate(lines):
        for earlier_id, earlier_no, earlier_line in lines[:index]:
            limit = max_edits if min(len(line), len(earlier_line)) >= min_chars else 0
            if (
                abs(len(line) - len(earlier_line)) <= limit
                and (edits := edit_distance(line, earlier_line)) <= limit
            ):
                yield doc_id, line_no, earlier_id, earlier_no, edits
                break
