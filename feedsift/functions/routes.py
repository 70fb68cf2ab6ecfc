"""Phrase-based rule that assigns each tweet to one of two routes."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The phrase that identifies a job seeker, and the names of the two routes.
JOB_PHRASE = "looking for a job in investment banking"
CLASSIFIED = "classified"
GENERAL = "general"
ROUTES = (CLASSIFIED, GENERAL)


@dataclass(frozen=True)
class PhraseRule:
    """Match text that contains ``phrase`` and none of the phrases in ``unless``.

    Phrases are matched as literal, case-sensitive substrings, ignoring word boundaries.
    """

    phrase: str = JOB_PHRASE
    unless: tuple[str, ...] = ()

    def matches(self, column: str = "tweet_txt") -> Column:
        """Check whether the text in a column matches the rule."""
        text = F.col(column)
        condition = text.contains(self.phrase)
        for excluded_phrase in self.unless:
            condition &= ~text.contains(excluded_phrase)
        return condition

    def route(self, column: str = "tweet_txt") -> Column:
        """Return ``CLASSIFIED`` if the text matches the rule, otherwise ``GENERAL``."""
        return F.when(self.matches(column), CLASSIFIED).otherwise(GENERAL)


JOB_RULE = PhraseRule()


def explode_routes() -> Column:
    """Explode each input row into one row per route."""
    return F.explode(F.lit(list(ROUTES)))


def is_retweet_text(column: str = "tweet_txt") -> Column:
    """Check whether the text starts with the retweet prefix ``RT @``."""
    return F.col(column).startswith("RT @")
