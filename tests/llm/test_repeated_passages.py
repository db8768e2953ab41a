"""Tests for chunking and substring deduplication against a brute-force sliding-window reference."""

from random import Random

import numpy as np
import pyarrow as pa

from ledgerscope.llm import chunking
from ledgerscope.llm.repeated_passages import remove_repeated_passages
from ledgerscope.llm.words import split_words
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    replace_words,
    with_clashing_columns,
)


def expected_remaining_words(texts: list[str]) -> list[list[str]]:
    first_doc_by_window, remaining_words = {}, []
    for doc_id, words in enumerate(map(str.split, texts)):
        repeated_indices = set()
        for i in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(tuple(words[i : i + 50]), doc_id)
                < doc_id
            ):
                repeated_indices.update(range(i, i + 50))
        remaining_words.append(
            [word for i, word in enumerate(words) if i not in repeated_indices]
        )
    return remaining_words


def test_unrolled_hash_matches_gear_recurrence():
    texts = ["a b", "", generate_text(1, 30), f"\n{generate_text(2, 30)}"]
    expected = []
    for data in map(str.encode, texts):
        rolling_hash = 0
        for i, byte in enumerate(data):
            rolling_hash = ((rolling_hash << 1) + int(chunking._GEAR[byte])) & 0xFFFF
            if data[i : i + 1].strip() and not data[i + 1 : i + 2].strip():
                expected.append(rolling_hash)
    words = split_words(pa.array(texts))
    assert (
        chunking.gear_hashes(words, np.repeat(range(4), words.counts)).tolist()
        == expected
    )


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(1, 2000)
    texts = pa.array([text, f"{text[:900]} put in {text[900:]}"])
    chunks = chunking.chunk_texts(texts, 50, 320).field("chunks")
    old_digests, new_digests = (
        {chunk["digest"] for chunk in doc_chunks} for doc_chunks in chunks.to_pylist()
    )
    assert len(old_digests) > 150 and len(old_digests - new_digests) <= 3


def test_emits_windows_only_where_chunk_boundaries_are_sparse():
    texts = pa.array([generate_text(1, 20_000), "again " * 200, "again " * 49, ""])
    windows = chunking.chunk_texts(texts, 50, 320).field("windows")
    prose_count, *other_counts = windows.value_lengths().to_pylist()
    assert prose_count < 200 and other_counts == [151, 0, 0]


def test_removes_only_duplicate_passages_meeting_min_length(as_if_large):
    rng = Random(1)
    passages = [
        generate_text(-n, length)
        for n, length in enumerate([49, 50, 50, 51, 52, 80, 300] * 4, 1)
    ]
    texts = [
        f"{generate_text(n, rng.choice([0, 2, 70]))} a{n} {passage} z{n}\n{generate_text(n + 1000, 20)}"
        for n, passage in enumerate(passages * 3, 100)
    ]
    texts += [
        passages[1],
        passages[6].replace(" ", "\n"),
        replace_words(passages[6], 3, 1),
    ]
    texts += [f"first {'again ' * 90}", f"second {'again ' * 90}"]
    texts += [
        replace_words(generate_text(8, 300), 9, 2),
        generate_text(8, 300),
        generate_text(8, 300),
    ]
    words = generate_text(7, 70).split()
    texts += [" ".join(words[:40]), " ".join(words[30:]), " ".join(words)]
    deduped_rows = rows_of(
        remove_repeated_passages(documents(enumerate(texts))), "doc_id", "text"
    )
    assert [text.split() for _, text in deduped_rows] == expected_remaining_words(texts)


def test_removes_duplicate_passage_whose_fragments_appear_in_earlier_documents(
    as_if_large,
):
    passage_words = generate_text(1, 120).split()
    line = generate_text(2, 9)
    fragments = [" ".join(passage_words[i : i + 45]) for i in range(0, 80, 5)]
    quote_words = generate_text(3, 60).split()
    bodies = [*fragments, *[" ".join(passage_words)] * 3]
    bodies += ["la " * count for count in (48, 200, 70, 300)]
    bodies += [f"{line}\n" * count for count in (4, 12, 8)]
    bodies += [
        " ".join([*quote_words[:48], "or", *quote_words[12:], "is", *quote_words]),
        " ".join(quote_words),
    ]
    texts = [f"a{n} {body} z{n}" for n, body in enumerate(bodies)]
    deduped_rows = rows_of(
        remove_repeated_passages(documents(enumerate(texts))), "doc_id", "text"
    )
    assert [text.split() for _, text in deduped_rows] == expected_remaining_words(texts)


def test_removes_duplicate_passages_containing_no_complete_chunk():
    passages = [generate_text(-n, 50) for n in range(1, 600)]
    passages += [" ".join([f"echo{count}"] * count) for count in range(48, 76)]
    passages += [
        " ".join(word * 4 for word in generate_text(-n, 52).split())
        for n in range(600, 640)
    ]
    texts = [
        f"{generate_text(n, n % 29)} a{n} {passage} z{n} {generate_text(n + 5000, n % 13)}"
        for n, passage in enumerate(passages * 2, 1000)
    ]
    deduped_rows = rows_of(
        remove_repeated_passages(documents(enumerate(texts))), "doc_id", "text"
    )
    expected = expected_remaining_words(texts)
    assert [
        doc_id for doc_id, text in deduped_rows if text.split() != expected[doc_id]
    ] == []
    assert len(deduped_rows) == len(texts)


def test_passage_matching_ignores_whitespace_differences():
    rng = Random(1)

    def randomize_whitespace(text: str) -> str:
        separators = ["\r\n", "\n\n", "  ", " ", "\t\v\f", " " * 400]
        return "".join(word + rng.choice(separators) for word in text.split()).strip()

    first = generate_text(1, 50)
    second = generate_text(2, 200)
    short = generate_text(3, 49)
    bodies = [
        first,
        randomize_whitespace(first),
        randomize_whitespace(second),
        second,
        short,
        randomize_whitespace(short),
    ]
    texts = [f"  é{n}\r\n\r\n{body}  z{n}  end" for n, body in enumerate(bodies)]
    deduped_df = remove_repeated_passages(documents(enumerate(texts)))
    expected = [(n, text, []) for n, text in enumerate(texts)]
    for n, num_words in ((1, 50), (3, 200)):
        span = {"start": 8, "length": len(bodies[n]), "words": num_words}
        expected[n] = n, f"é{n}\nz{n}  end", [span]
    assert rows_of(deduped_df, "doc_id", "text", "removed_spans") == expected


def test_distinct_texts_with_same_id_are_treated_as_separate_documents():
    first = generate_text(1, 200)
    second = generate_text(2, 200)
    unique_text = generate_text(3, 300)
    rows = [
        (1, first),
        (1, second),
        (2, f"{first} end"),
        (2, unique_text),
        (3, f"start {second}"),
    ]
    deduped_df = remove_repeated_passages(documents(rows))
    expected = [(1, first), (1, second), (2, "end"), (2, unique_text), (3, "start")]
    assert rows_of(deduped_df, "doc_id", "text") == sorted(expected)


def test_reports_removed_spans_and_leaves_other_rows_unchanged():
    passage = generate_text(1, 60)
    long_text = generate_text(2, 40_000)
    injected_rows = [(20, passage), (21, long_text), (22, long_text)]
    injected_rows += [(23, f"Été {passage}\nend"), (None, passage)] * 2
    edge_case_rows = enumerate([*EDGE_CASE_TEXTS, f"{generate_text(3, 60)} " * 2])
    docs = with_clashing_columns(documents([*edge_case_rows, *injected_rows]))
    deduped_df = remove_repeated_passages(docs)
    assert deduped_df.columns == [*docs.columns, "removed_spans"]
    expected_row = (23, "Été\nend", [{"start": 4, "length": len(passage), "words": 60}])
    assert rows_of(
        deduped_df.filter("doc_id > 21"), "doc_id", "text", "removed_spans"
    ) == [
        (22, "", [{"start": 0, "length": len(long_text), "words": 40_000}]),
        expected_row,
        expected_row,
    ]
    unchanged_filter = "doc_id IS NULL OR doc_id < 22"
    assert rows_of(
        deduped_df.filter(unchanged_filter).drop("removed_spans")
    ) == rows_of(docs.filter(unchanged_filter))
    assert remove_repeated_passages(documents([])).isEmpty()
