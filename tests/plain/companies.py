"""Reference implementations of the company name matching jobs, using all-pairs comparison."""

import os
from collections import Counter
from collections.abc import Hashable, Iterable
from itertools import combinations

from tests.plain.leads import clean, distinct_leads
from tests.support.tables import read_rows


def find_components(
    nodes: Iterable[Hashable], links: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in links:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def within_one_edit(left: str, right: str) -> bool:
    prefix_len = len(os.path.commonprefix([left, right]))
    return (
        left[prefix_len + 1 :] in (right[prefix_len + 1 :], right[prefix_len:])
        or left[prefix_len:] == right[prefix_len + 1 :]
    )


def company_name_groups(folder: str) -> list[tuple]:
    lead_counts = Counter(
        lead["company"] for lead in distinct_leads(folder) if lead["company"]
    )
    normalized = {
        name: "".join(
            char for char in name.lower() if char.isalpha() or char.isdecimal()
        )
        for name in lead_counts
    }

    def is_match(left: str, right: str) -> bool:
        return left == right != "" or (
            min(len(left), len(right)) >= 8 and within_one_edit(left, right)
        )

    groups = find_components(
        lead_counts,
        [
            (a, b)
            for a, b in combinations(lead_counts, 2)
            if is_match(normalized[a], normalized[b])
        ],
    )
    return [
        (
            name,
            lead_counts[name],
            min(group, key=lambda n: (-lead_counts[n], n)),
            len(group),
        )
        for name, group in groups.items()
    ]


def similar_pairs(
    left_sets: dict[str, set], right_sets: dict[str, set], threshold: float
) -> list[tuple]:
    pairs = [
        (a, b, len(left & right) / len(left | right))
        for a, left in left_sets.items()
        for b, right in right_sets.items()
    ]
    return [pair for pair in pairs if pair[2] >= threshold]


def similar_company_names(folder: str) -> list[tuple]:
    def read_trigrams(table: str) -> dict[str, set]:
        names = {clean(row["company"]).lower() for row in read_rows(folder, table)}
        return {
            name: {name[start : start + 3] for start in range(len(name) - 2)}
            for name in names
            if len(name) >= 3
        }

    crm_trigrams = read_trigrams("crm_contacts")
    return similar_pairs(
        {
            name: trigrams
            for name, trigrams in read_trigrams("master_leads").items()
            if name not in crm_trigrams
        },
        crm_trigrams,
        0.7,
    )
