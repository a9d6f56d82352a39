"""The bounded cache of results by word."""

from carelake.llm.vocabulary import Memo


def test_learning_a_word_does_not_go_through_the_older_half():
    asked = []

    class Word(str):
        def __hash__(self):
            asked.append(self)
            return super().__hash__()

    memo = Memo(lambda words: [len(word) for word in words], limit=1000)
    memo.learn([[Word(f"word {i}") for i in range(5000)]])
    memo.learn([["next"]])  # the first words are the older half now
    asked.clear()
    known = memo.learn([["new", "word 17"]])
    assert (known["new"], known["word 17"]) == (3, 7)
    assert len(asked) < 20
