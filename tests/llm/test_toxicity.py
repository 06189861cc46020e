"""Toxicity filter tests. The toxic terms and their obfuscated spellings are synthetic."""

from __future__ import annotations

import math

import pytest

from starledger.llm.lexicon import Lexicon, Matcher, normalize_text
from starledger.llm.lexicon_learning import learn_lexicon
from starledger.llm.toxicity import THRESHOLD, drop_toxic, score_toxicity
from starledger.operators.frames import create_local_table
from tests.llm.support import docs_with_edge_case_ids, corpus, prose
from tests.support import collect_sorted

LEXICON = Lexicon(
    {"slob": 1.0, "trash": 0.5, "trash talker": 2.0, "dimwit*": 0.25, "?!": 9.0},
    exceptions=["trash can", "out the trash"],
)
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text, weights",
    [
        ("Slob!slob, SLOB$$$ @slob", [1, 1, 1, 1]),
        ("5l0b $1ob ѕlοb ｓｌｏｂ sl​ob tr@sh", [1, 1, 1, 1, 1, 0.5]),
        ("slobber aslob slób 5108", []),
        ("dimwitted dimwit undimwitted", [0.25, 0.25]),
        ("trash  talker", [2]),
        ("take out the tr4sh to the trash\ncan, you trash", [0.5]),
        ("trash cannon", [0.5]),
        ("", []),
    ],
)
def test_terms_match_whole_normalized_words_outside_exceptions(text, weights):
    assert [
        match.weight for match in sorted(Matcher(LEXICON).matches(normalize_text(text)))
    ] == weights


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("ΜΟRΟΝ TRASΗ ΖAΝΥ", "moron trash zany"),
        ("İDİOT", "idiot"),
        ("s\u0336l\u03360\u0336b\u0336", "slob"),
        ("ΝΗΜΑ", "νημα"),
        ("slo\u0301b", "slób"),
    ],
)
def test_normalizes_uppercase_homoglyphs_and_combining_marks(disguised, plain):
    assert normalize_text(disguised) == normalize_text(plain)


def test_scores_are_length_normalized_and_cover_full_text(spark):
    long_text = prose(1, 100_000)
    texts = ["you slob", f"{long_text} slob", long_text + " slob" * 50, None, ""]
    scored_rows = collect_sorted(
        score_toxicity(corpus(spark, texts), LEXICON), "doc_id", "toxic", "score"
    )
    assert [toxic for _, toxic, _ in scored_rows] == [True, False, True, False, False]
    assert scored_rows[0][2] == pytest.approx(1 - math.exp(-1 / math.sqrt(27) / 0.2))
    assert scored_rows[3][2] == scored_rows[4][2] == 0


def test_learns_terms_stems_and_exceptions_without_overfitting_to_duplicates(spark):
    toxic = [
        f"{prose(n, 20)} gronk {prose(-n, 20)} zzykk{prose(n, 1)}" for n in range(1, 31)
    ]
    toxic += [f"{prose(99, 60)} gronk gronk"] * 40
    clean = [prose(n, 40) + " gronk tree" * (n < 104) for n in range(100, 400)]
    labels = [*enumerate([1] * len(toxic) + [0] * len(clean)), (None, 1), (0, None)]
    documents_df = corpus(spark, [*toxic, *clean, None])
    lexicon = learn_lexicon(
        documents_df, create_local_table(spark, labels, LABEL_SCHEMA)
    )
    assert set(lexicon.terms) == {"gronk", "zzykk*"}
    assert lexicon.exceptions == ["gronk tree"]
    score = Matcher(lexicon).score
    assert score(normalize_text(f"{prose(7, 40)} zzykkunseen gr0nk")) > THRESHOLD
    assert score(normalize_text("a gronk tree")) == 0


def test_drop_toxic_preserves_non_toxic_rows_and_all_columns(spark):
    documents_df = docs_with_edge_case_ids(spark)
    filtered_df = drop_toxic(documents_df, Lexicon({"a": 1.0}))
    assert collect_sorted(filtered_df) == [
        row for row in collect_sorted(documents_df) if row[1] != "a"
    ]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0)]])
def test_handles_insufficient_labels_and_empty_input(spark, labels):
    documents_df = corpus(spark, ["some text", None])
    lexicon = learn_lexicon(
        documents_df, create_local_table(spark, labels, LABEL_SCHEMA)
    )
    assert collect_sorted(score_toxicity(documents_df, lexicon), "score") == [
        (0.0,),
        (0.0,),
    ]
    assert collect_sorted(score_toxicity(corpus(spark, []), lexicon)) == []
