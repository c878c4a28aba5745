"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = (
    """variant item root key start end count spans hits marks size words text_ row
    n_words kept_text kept_bytes removed_spans contaminated component_id KEPT score lang_pred
    n_tokens token_tree n_lines length offset a.b""".split()
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstuäé", k=5)) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), num_changes):
        words[pos] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


PASSAGE = generate_text(1, 70)

EDGE_CASE_DOCS: list[Doc] = [
    (1, None),
    (2, ""),
    (3, " \t\n\r "),
    (4, None),
    (5, "Short"),
    (6, "short"),
    (7, "12 + 34 = 46"),
    (-8, f"{generate_text(2, 30)} {PASSAGE}\n\n{generate_text(3, 9)}"),
    (9, PASSAGE),
    (9, PASSAGE),
    (10, PASSAGE.upper()),
    (11, " " + PASSAGE.replace(" ", "\t\v ") + "\f"),
    (12, mutate_text(PASSAGE, 4, 1)),
    (13, generate_text(5, 60)),
    (13, generate_text(5, 60) + " and a second text under the same id"),
    (13, generate_text(6, 60)),
    (14, generate_text(6, 60)),
    (None, generate_text(7, 60)),
    (None, PASSAGE),
    (None, None),
    (15, generate_text(7, 60)),
    (16, "na " * 300),
    (17, "na " * 80),
    (18, "日本語のテキスト、🙂 \x00" * 12),
    (19, "é日本語のテキスト、🙂 \x00" * 2 + "日本語のテキスト、🙂 \x00" * 3),
    (20, generate_text(8, 60_000)),
    (
        2**62,
        "\n".join([generate_text(9, 20), generate_text(8, 400), generate_text(9, 20)]),
    ),
]


def make_documents_df(
    spark: SparkSession, docs: Sequence[Doc], clashing: bool = False
) -> DataFrame:
    """Build a multi-partition DataFrame from ``docs``, with each list index in ``place``."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array([text for _, text in docs], pa.string()),
        "place": pa.array(range(len(docs)), pa.int64()),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(3, "place")
    return df.withColumns(
        dict.fromkeys(CLASHING_COLUMNS if clashing else (), lit("extra"))
    )


def collect_in_input_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` in input order, asserting that passthrough columns are unchanged."""
    rows = sorted(df.collect(), key=lambda row: row["place"])
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(
        row[name] == "extra"
        for row in rows
        for name in ("variant", "a.b")
        if name in row
    )
    return [tuple(row[name] for name in columns) for row in rows]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def positions_to_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    positions = set(positions)
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def find_duplicate_positions(
    docs: Sequence[tuple[int | None, Sequence]], width: int
) -> list[set[int]]:
    """Return each document's positions covered by a window that also occurs under a smaller ID."""

    def iter_windows(
        doc_id: int | None, tokens: Sequence
    ) -> Iterable[tuple[int, Sequence]]:
        starts = range(len(tokens) - width + 1) if doc_id is not None else ()
        return ((start, tokens[start : start + width]) for start in starts)

    min_doc_ids = {}
    for doc in docs:
        for _, window in iter_windows(*doc):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc[0]), doc[0])
    return [
        {
            pos + n
            for pos, window in iter_windows(*doc)
            if min_doc_ids[window] < doc[0]
            for n in range(width)
        }
        for doc in docs
    ]


def build_shingles(tokens: Sequence, width: int) -> set:
    return {
        tokens[pos : pos + width]
        for pos in range(max(len(tokens) - width, 0) + 1)
        if tokens
    }


def find_connected_components(sets: Sequence[set], threshold_pct: int) -> list[int]:
    """Label each set with its component's smallest index, using all-pairs Jaccard similarity."""
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = (
                [low if label == high else label for label in labels]
                if low < high
                else labels
            )
    return labels


def has_same_rows(left: Iterable, right: Iterable) -> bool:
    return Counter(map(tuple, left)) == Counter(map(tuple, right))
