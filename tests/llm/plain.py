"""Brute-force reference implementations of the operators, kept simple so they are easy to verify."""

import re
from collections import Counter, defaultdict
from itertools import combinations, takewhile
from string import ascii_lowercase, ascii_uppercase

from leadmill.llm.spot_signatures import ANCHORS

LOWER_ASCII = str.maketrans(ascii_uppercase, ascii_lowercase)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER_ASCII))
    return frozenset(
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def similar(
    sets: dict[int, frozenset], min_percent: int = 75
) -> dict[tuple[int, int], float]:
    inverted_index = defaultdict(list)
    for doc_id in sorted(sets):
        for element in sets[doc_id]:
            inverted_index[element].append(doc_id)
    overlaps = Counter()
    for ids, num_elements in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(ids, 2):
            overlaps[pair] += num_elements
    unions = {
        (a, b): len(sets[a]) + len(sets[b]) - shared
        for (a, b), shared in overlaps.items()
    }
    return {
        pair: shared / unions[pair]
        for pair, shared in overlaps.items()
        if 100 * shared >= min_percent * unions[pair]
    }


def label_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_repeated_lines(
    texts: dict[int, str | None],
    min_lines: int = 3,
    min_chars: int = 50,
    min_documents: int = 3,
) -> dict[int, list[int]]:
    """Return the line numbers to remove per document, using a trie to find the longest repeated run from each line."""
    doc_freq = Counter(
        line for text in texts.values() for line in set((text or "").split("\n"))
    )
    trie, removed = {}, {}
    for doc_id in sorted(texts):
        numbered = enumerate((texts[doc_id] or "").split("\n"))
        lines = [
            (line_no, line) for line_no, line in numbered if line.strip(" \t\n\v\f\r")
        ]
        to_remove = set()
        for start in range(len(lines)):
            node, run = trie, []
            for line_no, line in lines[start:]:
                if line in node:
                    run.append((line_no, line))
                node = node.setdefault(line, {})
            if len(run) < min_lines and sum(len(line) for _, line in run) < min_chars:
                run = list(
                    takewhile(lambda entry: doc_freq[entry[1]] >= min_documents, run)
                )
            if run:
                to_remove.update(range(run[0][0], run[-1][0] + 1))
        removed[doc_id] = sorted(to_remove)
    return removed


def classify_url(url: str | None, rules: list[tuple]) -> tuple:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].translate(LOWER_ASCII), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def find_high_confidence_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def spots(text: str | None, chain: int = 2, distance: int = 1) -> frozenset:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchor_positions = [i for i, word in enumerate(words) if word in ANCHORS] or range(
        len(words)
    )
    return frozenset(
        (
            words[i],
            *[word for word in words[i + 1 :] if word not in ANCHORS][
                distance - 1 :: distance
            ][:chain],
        )
        for i in anchor_positions
    )


def subsequence_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for i, right_item in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_item == right_item
                else max(prev_row[i + 1], row[-1])
            )
    return row[-1]
