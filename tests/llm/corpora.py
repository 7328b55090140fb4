"""Small synthetic corpora and shared test helpers."""

import random

from tests.builders import make_df

_SYLLABLES = "ka lo mi re su ta ven dor il an ur es ço ñe üb".split()


def generate_text(seed, n_words):
    """Generate pseudowords mixed with English stop words. Different seeds share no long span."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )


def words(text):
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def make_documents_df(spark, rows):
    """Create a DataFrame of ``(doc_id, text)`` rows spread across several partitions."""
    return make_df(spark, "doc_id bigint, text string", *rows).repartition(3)


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\v\f\r"),
    (None, None),
    (None, generate_text("no id", 60)),
    (-4, generate_text("twice", 70)),
    (-4, generate_text("twice", 70)),
    (-4, generate_text("same id", 55)),
    (-5, "Ünï CODE İß 😀 x\x00y\x1cz  it's 'll  \r\n\n  end 　"),
    (-6, "z" * 30_000),
    (2**62, "\n".join(generate_text(f"long {line}", 300) for line in range(40))),
]


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its component using label propagation."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
