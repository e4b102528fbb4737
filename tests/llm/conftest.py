import random

import pytest


@pytest.fixture
def invented_texts():
    """Texts made up for the tests: few distinct words, so that passages repeat by chance too."""

    def make(count: int, seed: int, longest: int = 60, words: str = "abcdef") -> list[str]:
        pick = random.Random(seed)
        blanks = [" ", "  ", "\n", "\t", " \r\n"]
        return [
            "".join(
                pick.choice(words) * pick.randint(1, 2) + pick.choice(blanks)
                for _ in range(pick.randint(0, longest))
            )
            for _ in range(count)
        ]

    return make
