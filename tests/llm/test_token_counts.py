"""Token counts against the tokenizer library's unigram model."""

import random

from sentencepiece import SentencePieceProcessor
from tokenizers import models

from stockcast.llm.queries import piece_model
from stockcast.llm.token_counts import BLANK, WordCounter, count_tokens, learn_scores

BYTES = [(f"<0x{b:02X}>", -50.0) for b in range(256)]


def test_counts_equal_the_library(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame([(1, "the other ring bathes  here\n in the nighté")], "doc_id long, text string")
    for vocabulary in (learn_scores(docs, piece_model("piece_bpe_32k.model")), [(BLANK, -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("aba", -3.0), ("ba", -2.0)]):
        library = models.Unigram([("<unk>", -50.0), *vocabulary, *BYTES], 0, True)
        counter = WordCounter([("<unk>", -50.0), *vocabulary])
        for _ in range(500):
            word = "".join(rng.choices("abtheringé一\U0001f600ሰ", k=rng.randint(1, 14)))
            assert counter[b" " + word.encode()] == len(library.tokenize(BLANK + word)), word
    docs = spark.createDataFrame([(1, None), (2, " \n"), (3, "ab ab"), (4, "")], "doc_id long, text string")
    assert [r["n_tokens"] for r in count_tokens(docs, [(BLANK, -1.0), ("ab", -1.0)]).orderBy("doc_id").collect()] == [0, 3, 4, 0]


def test_every_part_of_a_text_is_counted_as_by_the_model(spark):
    texts = ["development", "a\nb", "a  b", "a    b ", " a", "\n", "a\t\tb", "ሰላም", "a\r\nb", "ab▁c", "  "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = piece_model("piece_bpe_32k.model")
    own = [len(SentencePieceProcessor(model_proto=model).encode(t)) for t in texts]
    assert [r["n_tokens"] for r in count_tokens(docs, learn_scores(docs, model)).orderBy("doc_id").collect()] == own
