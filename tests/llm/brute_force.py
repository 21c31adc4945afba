"""Brute-force reference implementations of the text operators, one document or pair at a time."""

import os
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WHITESPACE_TOKEN_RE = re.compile(r"[^\x20\x09-\x0D]+")
_WORD_RE = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))


def token_ids(text, name="byte_bpe_50k.json"):
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def _ngrams(words, n):
    n = min(n, len(words))
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)] if words else []


def shingles(text, ngram_size=5):
    return frozenset(
        _ngrams(
            _WHITESPACE_TOKEN_RE.findall((text or "").translate(_ASCII_LOWER)),
            ngram_size,
        )
    )


def links(texts, ngram_size=5, threshold=Fraction(4, 5)):
    """Return ID pairs, lower first, whose shingle Jaccard similarity is at least ``threshold``."""
    shingle_sets = {
        doc_id: shingles(text, ngram_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for ids, count in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(ids, 2):
            overlaps[pair] += count
    numerator, denominator = threshold.as_integer_ratio()
    return {
        (a, b)
        for (a, b), overlap in overlaps.items()
        if denominator * overlap
        >= numerator * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def connected_components(ids, edges):
    labels = {doc_id: doc_id for doc_id in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def contamination(texts, benchmark_items, ngram_size=10):
    """Yield each text's word count, contaminated word count and sorted matching benchmark IDs."""
    inverted_index = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in _ngrams(
            _WORD_RE.findall((text or "").translate(_ASCII_LOWER)), ngram_size
        ):
            inverted_index[ngram].add(item_id)
    lengths = set(map(len, inverted_index))
    for text in texts:
        words = _WORD_RE.findall((text or "").translate(_ASCII_LOWER))
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if item_ids := inverted_index.get(tuple(words[i : i + length])):
                    matched_positions.update(range(i, i + length))
                    matched_ids |= item_ids
        yield len(words), len(matched_positions), sorted(matched_ids - {None})


def base_counts(text):
    """Return word, word-character, symbol, repeated line and word counts, and the reject flag."""
    text = text or ""
    words = _WHITESPACE_TOKEN_RE.findall(text)
    lines = [line for line in text.split("\n") if _WHITESPACE_TOKEN_RE.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )
