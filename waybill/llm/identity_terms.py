"""Generate counterfactual sentences by swapping identity terms."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc

# Each line is a group of interchangeable terms. The last term is a neutral baseline, so that
# mentioning an identity is also compared with mentioning none.
IDENTITY_TERMS = (
    "christian catholic muslim jewish hindu buddhist sikh atheist local",
    "christians catholics muslims jews hindus buddhists sikhs atheists people",
    "black white asian african european latino hispanic arab indigenous local",
    "american mexican chinese indian nigerian polish turkish foreign local",
    "americans mexicans asians africans arabs immigrants refugees foreigners people",
    "gay lesbian bisexual homosexual heterosexual queer transgender nonbinary local",
    "gays lesbians homosexuals heterosexuals people",
    "deaf blind disabled autistic elderly young local",
    "woman man girl boy person",
    "women men girls boys people",
    "she he someone",
)


class IdentityTermSwapper:
    """Swap identity terms in sentences. Each entry of ``groups`` is a space-separated list of terms."""

    def __init__(self, groups: Sequence[str] = IDENTITY_TERMS):
        self._others = {
            term: terms[i + 1 :] + terms[:i]
            for terms in map(str.split, map(str.lower, groups))
            for i, term in enumerate(terms[:-1])
        }

    def counterfactuals(self, sentence: str) -> list[str]:
        """Return lowercase variants of ``sentence``, cycling each identity term through its substitutes."""
        tokens = re.split(r"(\w+)", sentence.lower())
        substitutes = [self._others.get(token, [token]) for token in tokens]
        num_variants = max(
            (len(self._others.get(token, ())) for token in tokens), default=0
        )
        return [
            "".join(options[i % len(options)] for options in substitutes)
            for i in range(num_variants)
        ]

    def pairs(self, texts: pa.Array) -> Iterator[tuple[str, str]]:
        """Yield (sentence, counterfactual) pairs for each sentence in ``texts`` with an identity term."""
        sentences = pc.split_pattern_regex(texts, r"[.!?\n]+").flatten()
        term_pattern = (
            rf"(?:^|\PL)(?:{'|'.join(map(re.escape, self._others))})(?:\PL|$)"
        )
        matching_sentences = sentences.filter(
            pc.match_substring_regex(sentences, term_pattern, ignore_case=True)
        )
        for sentence in matching_sentences.to_pylist():
            yield from (
                (sentence, variant) for variant in self.counterfactuals(sentence)
            )
