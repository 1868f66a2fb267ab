"""Naive reference implementations that share no code with the operators under test."""

import base64
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby
from pathlib import Path

import tiktoken

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return WORD_PATTERN.findall(text or "")


def tokenize_lowercase(text):
    return words((text or "").translate(_ASCII_LOWERCASE_TABLE))


def get_ngrams(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def get_shingles(text, width):
    tokens = tokenize_lowercase(text)
    return set(get_ngrams(tokens, min(width, len(tokens)))) if tokens else set()


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def cluster_by_similarity(texts, width, threshold_percent):
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}

    def is_similar(a, b):
        if not a or 100 * min(len(a), len(b)) < threshold_percent * max(len(a), len(b)):
            return False
        intersection_size = len(a & b)
        return 100 * intersection_size >= threshold_percent * (
            len(a) + len(b) - intersection_size
        )

    return find_connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )


def compute_base_counts(text):
    tokens = words(text)
    trigrams = get_ngrams(tokens, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 50
        or 100 * len(repeated_positions) > 50 * len(tokens),
    }


def get_non_blank_lines(text):
    return [
        line.strip(string.whitespace)
        for line in (text or "").split("\n")
        if words(line)
    ]


def find_longest_previous_matches(sequences):
    """Map each (ID, position) to the length of the longest run starting there that also starts at an earlier position."""
    occurrences, match_lengths = defaultdict(list), {}
    for doc_id, sequence in sorted(sequences.items()):
        for pos, symbol in enumerate(sequence):
            longest = 0
            for other, start in occurrences[symbol]:
                max_length = min(len(other) - start, len(sequence) - pos)
                longest = max(
                    longest,
                    next(
                        (
                            n
                            for n in range(max_length)
                            if other[start + n] != sequence[pos + n]
                        ),
                        max_length,
                    ),
                )
            match_lengths[doc_id, pos] = longest
            occurrences[symbol].append((sequence, pos))
    return match_lengths


def deduplicate_lines(texts, min_lines, min_bytes):
    lines_by_doc = {doc_id: get_non_blank_lines(text) for doc_id, text in texts.items()}
    duplicate_positions = set()
    for (doc_id, pos), match_length in find_longest_previous_matches(
        lines_by_doc
    ).items():
        if (
            match_length >= min_lines
            and len("".join(lines_by_doc[doc_id][pos : pos + match_length]).encode())
            >= min_bytes
        ):
            duplicate_positions.update(
                (doc_id, pos + offset) for offset in range(match_length)
            )
    return {
        doc_id: [
            line
            for pos, line in enumerate(lines)
            if (doc_id, pos) not in duplicate_positions
        ]
        for doc_id, lines in lines_by_doc.items()
    }


def merge_lines_into_paragraphs(text, min_words):
    paragraphs = []
    for _, lines in groupby(
        get_non_blank_lines(text), lambda line: len(words(line)) >= min_words
    ):
        chunks = [[]]
        for line in lines:
            if len(chunks[-1]) >= min_words:
                chunks.append([])
            chunks[-1] += words(line)
        if len(chunks) > 1 and len(chunks[-1]) < min_words:
            chunks[-2:] = [chunks[-2] + chunks[-1]]
        paragraphs += map(" ".join, chunks)
    return paragraphs


def deduplicate_paragraphs(texts, min_words, width, threshold_percent):
    duplicate_positions = set()
    first_occurrences = {}
    paragraphs = {}
    for doc_id, text in sorted(texts.items()):
        for start, ngram in enumerate(get_ngrams(tokenize_lowercase(text), min_words)):
            first_doc_id, first_start = first_occurrences.setdefault(
                hash(ngram), (doc_id, start)
            )
            if first_doc_id != doc_id or start >= first_start + min_words:
                duplicate_positions.update(
                    (doc_id, start + offset) for offset in range(min_words)
                )
        start = 0
        for paragraph in merge_lines_into_paragraphs(text, min_words):
            if len(words(paragraph)) >= min_words:
                paragraphs[doc_id, start] = paragraph
            start += len(words(paragraph))

    shingle_sets = {
        paragraph_id: get_shingles(paragraph, width)
        for paragraph_id, paragraph in paragraphs.items()
    }
    inverted_index = defaultdict(list)
    for paragraph_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(paragraph_id)
    candidate_pairs = {
        pair
        for paragraph_ids in inverted_index.values()
        for pair in combinations(paragraph_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    for (doc_id, start), canonical_id in find_connected_components(
        paragraphs, edges
    ).items():
        if canonical_id != (doc_id, start):
            duplicate_positions.update(
                (doc_id, start + offset)
                for offset in range(len(words(paragraphs[doc_id, start])))
            )
    return {
        doc_id: [
            word
            for pos, word in enumerate(words(text))
            if (doc_id, pos) not in duplicate_positions
        ]
        for doc_id, text in texts.items()
    }


def load_tiktoken_encoding(ranks_path, pattern):
    pairs = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
