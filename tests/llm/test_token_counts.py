import re
import string
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_ROWS, create_corpus_df, read_rows, split_words
from tests.support import to_multiset
from wagemill.llm import queries
from wagemill.llm.token_counts import PieceAutomaton, count_tokens
from wagemill.llm.vocabulary import get_token_bytes, get_tokenizer_path

MAX_TOKEN_LENGTH = 128
VOCABULARY_STRATEGY = st.sets(
    st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=14
)


def tokenize_greedily(word, initial_vocab, continuation_vocab):
    n_pieces = start = 0
    while start < len(word):
        vocab = continuation_vocab if start else initial_vocab
        candidate_ends = range(min(len(word), start + MAX_TOKEN_LENGTH), start, -1)
        matching_ends = (end for end in candidate_ends if word[start:end] in vocab)
        if (start := next(matching_ends, None)) is None:
            return 0
        n_pieces += 1
    return n_pieces


def reference_token_counts(rows, tokenizer):
    vocab = set(get_token_bytes(tokenizer))
    initial_vocab = {t[1:] for t in vocab if t[:1] == b" "} | {
        t for t in vocab if len(t) == 1
    }
    results = Counter()
    for doc_id, text in rows:
        padded_text = re.sub(
            f"[{re.escape(string.punctuation)}]", r" \g<0> ", text or ""
        )
        n_tokens = sum(
            tokenize_greedily(word.encode(), initial_vocab, vocab)
            for word in split_words(padded_text)
        )
        results[doc_id, len(split_words(text)), n_tokens, 0] += 1
    return results


@settings(max_examples=500, deadline=None)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abc", max_size=12).map(str.encode), max_size=10),
)
def test_automaton_counts_match_greedy_tokenization(
    initial_vocab, continuation_vocab, words
):
    words_from_vocab = [
        prefix + b"".join(sorted(continuation_vocab)[:3]) for prefix in initial_vocab
    ]
    automaton = PieceAutomaton(initial_vocab, continuation_vocab)
    for word in words + words_from_vocab:
        assert automaton.count_pieces(word) == tokenize_greedily(
            word, initial_vocab, continuation_vocab
        )


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    pieces = [
        "[UNK]",
        "a",
        "abcdx",
        "##b",
        "##c",
        "##cdy",
        "##dz",
        "é",
        "##é",
        ",",
        "!",
    ]
    tokenizer = Tokenizer(
        models.WordPiece({p: n for n, p in enumerate(pieces)}, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.save(path := str(tmp_path / "pieces.json"))

    docs_df = create_corpus_df(
        spark,
        enumerate(["abcdz", "abcz, abcd!", "abcdxé éé?", "b ##b è", "abcdy\nabc"]),
    )
    for row in count_tokens(docs_df, PieceAutomaton.from_file(path)).collect():
        tokens = tokenizer.encode(row.text).tokens
        assert (row.n_tokens, row.n_unknown) == (len(tokens), tokens.count("[UNK]"))


def test_query_matches_brute_force(spark, tiny_dir, tokenizer):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tiny_dir)]
    assert to_multiset(queries.token_counts(spark, tiny_dir)) == reference_token_counts(
        rows, tokenizer
    )


def test_edge_cases_match_brute_force(spark, tokenizer):
    automaton = PieceAutomaton.from_file(get_tokenizer_path(queries.TOKENIZER))
    counts_df = count_tokens(create_corpus_df(spark, EDGE_CASE_ROWS), automaton)
    assert to_multiset(counts_df.drop("text")) == reference_token_counts(
        EDGE_CASE_ROWS, tokenizer
    )
