"""Token ids by way of distinct words equal those of the whole tokenizer."""

from array import array

from podium.llm.packing import WordIds, read_tokenizer

# Texts made up for the test, special-token spellings among them.
TEXTS = [
    "", " ", "Plain words, twice. Plain words, twice.", "a<|endoftext|> b <|EndOfText|> c", "ΑΣ x́! ß.. 12,5, 12., ''' a'''",
    "It's DON'T the\n\tdogs' _x_ a,,b ½ é", "<|startoftext|>", "a <| b |>",
]


def test_ids_equal_the_whole_tokenizer():
    ids = WordIds(read_tokenizer())
    expected = [array("I", ids.tokenizer.encode(t, add_special_tokens=False).ids).tobytes() for t in TEXTS]
    assert list(ids.encode(TEXTS)) == expected
    assert list(ids.encode(TEXTS)) == expected  # words known by now


def test_marks_after_a_word_are_encoded_apart():
    ids, encoded = WordIds(read_tokenizer()), []
    whole = ids.tokenizer

    class Recorder:
        def encode_batch_fast(self, words, **options):
            encoded.extend(words)
            return whole.encode_batch_fast(words, **options)

    ids.tokenizer, text = Recorder(), "été*** Été; été, été!? été"
    assert list(ids.encode([text])) == [array("I", whole.encode(text, add_special_tokens=False).ids).tobytes()]
    assert sorted(encoded) == ["!?", "***", ",", ";"]
