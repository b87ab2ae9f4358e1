"""Tests for span deduplication against a brute-force search over all sentence spans."""

import random
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import jobs
from foldwise.llm.spans import SpanRule, remove_repeated_spans, split_sentences
from tests.helpers import collect_sorted_tuples
from tests.llm.helpers import documents, prose, read_table_rows, with_clashing_columns


def reference_remove_repeats(texts, rule):
    seen, results = set(), []
    for text in texts:
        sentences, duplicate_indices = split_sentences(text), set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                words = tuple("".join(sentences[start:end]).split())
                if len(words) >= rule.long_words or (
                    end - start >= rule.sentences and len(words) >= rule.min_words
                ):
                    duplicate_indices.update(range(start, end) if words in seen else ())
                    seen.add(words)
        results.append(
            "".join(
                sentence
                for index, sentence in enumerate(sentences)
                if index not in duplicate_indices
            )
        )
    return results


def word_ngrams(text, n_words):
    words = text.split()
    return {
        tuple(words[start : start + n_words])
        for start in range(len(words) - n_words + 1)
    }


def collect_deduplicated_texts(docs, *rule):
    return [
        text
        for _, text in collect_sorted_tuples(
            remove_repeated_spans(docs, *rule), "doc_id", "text"
        )
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.text(' \n\t.!?。")aé'))
def test_split_sentences_is_lossless(text):
    assert "".join(split_sentences(text)) == text
    assert all(split_sentences(text))


def test_detects_sentence_boundaries():
    expected = ["Pi is 3.14, see a.b/c. ", '"Really?!" ', "No stop\n\n", "好。", "End"]
    assert split_sentences("".join(expected)) == expected


@pytest.mark.parametrize(
    "rule", [SpanRule(3, 1, 1000), SpanRule(3, 9, 12), SpanRule(2, 6, 7)]
)
def test_removes_exactly_the_sentences_in_repeated_spans(spark, rule):
    rng = random.Random(0)
    sentences = [
        f"{'wörd ' * size}no{index}."
        for index, size in enumerate((0, 0, 1, 2, 4, 7, 12))
    ]
    texts = [
        "".join(
            rng.choice(sentences) + rng.choice([" ", "\n", "  "]) for _ in range(n % 12)
        )
        for n in range(60)
    ]
    assert collect_deduplicated_texts(
        documents(spark, texts).repartition(5), rule
    ) == reference_remove_repeats(texts, rule)


def reference_span_cuts(texts, rule):
    """Return each text's words after deduplicating sentence spans, plus one word n-gram per passage that has none."""
    seen = set()
    results = []
    ngram_size = rule.passage_words // 2 + 1
    for text in texts:
        words = text.split()
        boundaries = [
            0,
            *accumulate(len(sentence.split()) for sentence in split_sentences(text)),
        ]
        spans = {
            (start, end)
            for (i, start), (j, end) in combinations(enumerate(boundaries), 2)
            if end - start >= rule.long_words
            or (j - i >= rule.sentences and end - start >= rule.min_words)
        }
        # Hashes are compared as signed 32-bit integers.
        word_hashes = [
            ((sum(f"{word} ".encode()) * 0x9E3779B1 + 2**31) % 2**32, index)
            for index, word in enumerate(words)
        ]
        window_starts = (
            range(len(words) - rule.passage_words + 1) if rule.passage_words else ()
        )
        uncovered_starts = [
            offset
            for offset in window_starts
            if not any(
                offset < start and end < offset + rule.passage_words
                for start, end in spans
            )
        ]
        minimizers = (
            min(word_hashes[offset : offset + rule.passage_words - ngram_size + 1])
            for offset in uncovered_starts
        )
        spans |= {(start, start + ngram_size) for _, start in minimizers}
        duplicate_indices = set()
        for start, end in sorted(spans):
            duplicate_indices.update(
                range(start, end) if tuple(words[start:end]) in seen else ()
            )
            seen.add(tuple(words[start:end]))
        results.append(
            [word for index, word in enumerate(words) if index not in duplicate_indices]
        )
    return results


def test_default_rule_matches_brute_force_with_and_without_word_ngrams(spark):
    rng = random.Random(2)
    sources = [
        prose(size, 300, sentence_words=size).split() for size in (3, 7, 20, 45, 300)
    ]
    excerpts = [
        source[start : start + rng.randint(10, 90)]
        for source in sources
        for start in range(0, 200, 9)
    ]
    texts = [
        " ".join(word for excerpt in rng.sample(excerpts, 2) for word in excerpt)
        for _ in range(40)
    ]
    rules = SpanRule(), SpanRule(passage_words=0)
    results = [
        [
            text.split()
            for text in collect_deduplicated_texts(
                documents(spark, texts).repartition(3), rule
            )
        ]
        for rule in rules
    ]
    assert results == [reference_span_cuts(texts, rule) for rule in rules]
    assert (
        results[0]
        != results[1]
        == [text.split() for text in reference_remove_repeats(texts, rules[1])]
    )


def test_removes_repeats_regardless_of_punctuation_and_keeps_common_phrases(spark):
    passages = [prose(size, 56, sentence_words=size) for size in (2, 8, 30, 56)]
    common_phrases = "Yes. No. Thank you very much. "
    contexts = [
        (prose(100 + n, 24) + common_phrases, prose(200 + n, 24)) for n in range(12)
    ]
    texts = [
        passage + before + after for passage, (before, after) in zip(passages, contexts)
    ]
    texts += [
        after + passage + before
        for passage, (before, after) in zip(2 * passages, contexts[4:])
    ]
    assert collect_deduplicated_texts(documents(spark, texts)) == texts[:4] + [
        after + before for before, after in contexts[4:]
    ]


def test_detects_fifty_word_repeats_at_any_offset(spark):
    rng = random.Random(1)
    unique_words = {}
    texts = []
    for n in range(240):
        source = prose(n // 2, 400, sentence_words=(5, 20, 35, 400)[n // 2 % 4]).split()
        passage = source[n // 2 : n // 2 + 50]
        unique_words[n] = [
            f"own{n}.{index}{rng.choice(['.', *[''] * 20])}"
            for index in range(rng.randrange(80))
        ]
        offset = rng.randint(0, len(unique_words[n]))
        texts.append(
            " ".join(unique_words[n][:offset] + passage + unique_words[n][offset:])
        )
    results = collect_deduplicated_texts(documents(spark, texts).repartition(5))
    assert results[::2] == texts[::2]
    for n in range(1, 240, 2):
        assert len(results[n].split()) <= len(texts[n].split()) - SpanRule().min_words
        assert [
            word for word in results[n].split() if word.startswith("own")
        ] == unique_words[n]


def test_removes_long_unpunctuated_repeat_except_at_boundaries(spark):
    passage = prose(1, 2000).replace(".", "")
    first, second = collect_deduplicated_texts(
        documents(spark, [f"one {passage}two", f"three {passage}four"])
    )
    assert first == f"one {passage}two"
    assert (
        second.startswith("three ")
        and second.endswith(" four")
        and len(second.split()) <= 50
    )


def test_job_trims_every_document_repeating_an_earlier_fifty_word_span(
    spark, small_dir
):
    seen, ids_with_repeats = set(), set()
    for row in sorted(
        read_table_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ngrams = word_ngrams(row["text"], 50)
        ids_with_repeats.update([row["doc_id"]] if ngrams & seen else [])
        seen |= ngrams
    trimmed_df = jobs.repeated_passages(spark, small_dir).filter("n_removed_bytes > 0")
    assert ids_with_repeats and ids_with_repeats <= {
        doc_id for (doc_id,) in collect_sorted_tuples(trimmed_df, "doc_id")
    }


def test_leading_whitespace_does_not_cause_self_match(spark):
    texts = [
        whitespace + prose(whitespace, 78, sentence_words=26)
        for whitespace in ("\n", " \n\n", "  ", "\r\n\t")
    ]
    assert collect_deduplicated_texts(documents(spark, [*texts, " ", *texts])) == [
        *texts,
        " ",
        "",
        "",
        "",
        "",
    ]


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    passage = prose("shared", 64)
    texts = [prose(n, 16) + (passage if n % 3 == 1 else "") for n in range(300)]
    result = collect_deduplicated_texts(documents(spark, texts).repartition(7))
    assert result == [
        text if n == 1 else text.replace(passage, "") for n, text in enumerate(texts)
    ]


def test_handles_edge_case_rows(spark):
    text = "É " + prose(1, 40)
    other_text = prose(2, 40)
    long_text = prose(3, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text),
        (4, text),
        (5, text),
        (5, other_text),
        (None, other_text),
        (6, 2 * long_text),
    ]
    docs = with_clashing_columns(
        documents(spark, [row[1] for row in rows], ids=[row[0] for row in rows])
    )
    result = remove_repeated_spans(docs)
    assert result.columns == docs.columns
    actual = collect_sorted_tuples(result, "doc_id", "text", "removed")
    assert actual == [
        (None, "", [(0, len(other_text))]),
        *[(*row, []) for row in rows[:5]],
        (5, "", [(0, len(text.encode()))]),
        (5, other_text, []),
        (6, long_text, [(len(long_text), 2 * len(long_text))]),
    ]
    assert remove_repeated_spans(docs.limit(0)).count() == 0
