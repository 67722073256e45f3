"""Identity terms, and counterfactual sentences generated by substituting them."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

# Classes of interchangeable English terms: sexual orientation and gender identity, religion,
# origin, age and disability, then plural and singular nouns. Each class ends with a neutral term,
# so that a text is not penalised merely for mentioning an identity group.
IDENTITY_TERM_CLASSES = tuple(
    tuple(terms.split())
    for terms in (
        "gay lesbian bisexual queer homosexual heterosexual straight transgender nonbinary local",
        "christian catholic protestant muslim jewish hindu buddhist sikh atheist local",
        "black white asian african european american arab hispanic indian chinese mexican local",
        "young elderly blind deaf disabled autistic local",
        "women men gays lesbians christians muslims jews hindus atheists immigrants neighbours",
        "woman man girl boy jew immigrant refugee neighbour",
    )
)


def build_identity_pattern(classes: Sequence[Sequence[str]]) -> str:
    """Build a regex that matches any identity term, excluding each class's neutral term."""
    terms = sorted({re.escape(term) for terms in classes for term in terms[:-1]})
    return rf"(?i)\b(?:{'|'.join(terms)})\b"


def generate_counterfactuals(
    sentence: str, classes: Sequence[Sequence[str]]
) -> Iterator[str]:
    """Yield variants of the sentence, replacing one class's terms with each other term in it."""
    for terms in classes:
        pattern = re.compile(build_identity_pattern([terms]))
        if pattern.search(sentence):
            variants = (term.join(pattern.split(sentence)) for term in terms)
            yield from (
                variant for variant in variants if variant.lower() != sentence.lower()
            )
