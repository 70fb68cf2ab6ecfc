"""The ``report`` subcommands. Each calls a library function and writes or shows the result."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from datetime import timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feedsift.analytics import (
    authors,
    corpus,
    feed,
    payloads,
    routing_quality,
    sketches,
    tags,
    vocabulary,
)
from feedsift.cli import inputs, options
from feedsift.cli.inputs import (
    RULES,
    TWEET_LABELS,
    TWEETS,
    UPLOADS,
    WATCH_LIST,
    TableInput,
)
from feedsift.cli.options import Command, Options, duration_option, option
from feedsift.graph import mentions, threads
from feedsift.graph.communities import MIN_GAIN
from feedsift.models import forecast, word_vectors
from feedsift.operators import windows, words
from feedsift.operators.windows import REPORT_WINDOW, TWEET_WINDOW
from feedsift.sources.text import read_lines


class Setting(NamedTuple):
    """CLI options and a function that resolves their values to a report argument."""

    options: Options
    value: Callable[[SparkSession, Namespace], Any]


class Report:
    """A report function and the CLI bindings for its arguments."""

    def __init__(
        self,
        compute: Callable[..., DataFrame],
        *sources: Setting | TableInput,
        **settings: Setting,
    ):
        self.compute = compute
        self._sources = sources
        self._settings = settings

    @property
    def command(self) -> Command:
        """The CLI command, named after the report function and using its docstring as help text."""
        option_groups = (
            argument.options for argument in (*self._sources, *self._settings.values())
        )
        name = self.compute.__name__
        description = inspect.getdoc(self.compute).replace("``", "")
        return Command(
            name,
            description,
            self._run,
            options.merge_options(*option_groups, options.RESULT),
        )

    def _run(self, spark: SparkSession, args: Namespace) -> None:
        source_dfs = [source.value(spark, args) for source in self._sources]
        kwargs = {
            name: setting.value(spark, args) for name, setting in self._settings.items()
        }
        options.deliver(self.compute(*source_dfs, **kwargs), args)


def _simple_argument(name: str, help_text: str, **settings: Any) -> Setting:
    flag = f"--{name.replace('_', '-')}"
    return Setting(
        option(flag, help_text, **settings), lambda _, args: getattr(args, name)
    )


def _window_argument(default: timedelta) -> Setting:
    window_option = duration_option("--window", "the size of the window", default)
    return Setting(window_option, lambda _, args: args.window)


def _top_n_argument(default: int) -> Setting:
    return _simple_argument(
        "top", "the length of each ranking", type=int, default=default
    )


_MESSAGES = Setting(
    options.SOURCE, lambda spark, args: options.messages(spark, args, False)
)
_LINES = Setting(
    option("--input", "a text file, folder or glob", required=True),
    lambda spark, args: read_lines(spark, args.input),
)
_RULE = Setting(options.RULE, lambda _, args: options.rule(args))
_PHRASE = Setting(options.PHRASE, lambda _, args: args.phrase)
_SEED = _simple_argument("seed", "the seed of all random choices", type=int, default=0)
_MIN_COUNT = _simple_argument(
    "min_count", "the fewest occurrences to report", type=int, default=5
)
_MIN_GAIN = _simple_argument(
    "min_gain",
    "the least gain in modularity to go on for",
    type=float,
    default=MIN_GAIN,
)
_PATTERN = _simple_argument(
    "pattern",
    "the regular expression of words",
    default=vocabulary.HIRING_WORDS_PATTERN,
)
_PATTERNS = _simple_argument(
    "patterns", "the regular expressions to try", nargs="+", required=True
)
_LATENESS_SETTINGS = _simple_argument(
    "lateness_ms",
    "the settings to try",
    type=int,
    nargs="+",
    default=feed.LATENESS_SETTINGS_MS,
)

REPORTS = (
    Report(
        feed.feed_health, _MESSAGES, size=_window_argument(REPORT_WINDOW), rule=_RULE
    ),
    Report(feed.feed_gaps, _MESSAGES, size=_window_argument(TWEET_WINDOW)),
    Report(feed.withheld_tweets, _MESSAGES, size=_window_argument(REPORT_WINDOW)),
    Report(feed.topic_backlog, _MESSAGES),
    Report(feed.volume_spikes, _MESSAGES),
    Report(feed.lateness_tradeoff, _MESSAGES, settings_ms=_LATENESS_SETTINGS),
    Report(sketches.delivery_lag, _MESSAGES),
    Report(payloads.payload_field_profile, _MESSAGES),
    Report(windows.restamp_tweets, _MESSAGES, size=_window_argument(TWEET_WINDOW)),
    Report(forecast.volume_forecast, TWEETS, rule=_RULE),
    Report(routing_quality.routing_accuracy, TWEETS, TWEET_LABELS, rule=_RULE),
    Report(routing_quality.phrase_near_misses, _MESSAGES, phrase=_PHRASE),
    Report(routing_quality.phrase_suggestions, TWEETS, TWEET_LABELS, rule=_RULE),
    Report(routing_quality.rule_hit_report, TWEETS, RULES),
    Report(authors.job_seeker_leads, TWEETS, rule=_RULE),
    Report(authors.daily_route_report, TWEETS, rule=_RULE),
    Report(authors.screen_name_history, TWEETS),
    Report(authors.repeated_texts, TWEETS, rule=_RULE),
    Report(authors.most_retweeted, _MESSAGES, count=_top_n_argument(10)),
    Report(sketches.daily_author_summaries, TWEETS, rule=_RULE),
    Report(sketches.distinct_authors, inputs.AUTHOR_SUMMARIES),
    Report(sketches.audience_summaries, TWEETS, RULES),
    Report(sketches.audience_overlap, inputs.AUDIENCE_SUMMARIES),
    Report(vocabulary.distinctive_words, TWEETS, rule=_RULE, min_count=_MIN_COUNT),
    Report(
        vocabulary.top_words_by_window,
        TWEETS,
        size=_window_argument(REPORT_WINDOW),
        rule=_RULE,
    ),
    Report(vocabulary.trending_words, TWEETS, count=_top_n_argument(10)),
    Report(vocabulary.pattern_words_by_day, TWEETS, pattern=_PATTERN),
    Report(
        word_vectors.related_words,
        TWEETS,
        count=_top_n_argument(10),
        min_count=_MIN_COUNT,
        seed=_SEED,
    ),
    Report(tags.tag_counts_by_window, _MESSAGES, size=_window_argument(REPORT_WINDOW)),
    Report(tags.hashtag_pairs, _MESSAGES),
    Report(words.empty_line_stats, _LINES),
    Report(words.match_stats, _LINES, patterns=_PATTERNS),
    Report(sketches.frequent_words, _LINES),
    Report(corpus.word_collocations, UPLOADS, min_count=_MIN_COUNT),
    Report(corpus.file_keywords, UPLOADS, count=_top_n_argument(5)),
    Report(threads.reply_threads, _MESSAGES),
    Report(mentions.mention_influence, _MESSAGES),
    Report(mentions.mention_components, _MESSAGES),
    Report(mentions.mention_communities, _MESSAGES, seed=_SEED, min_gain=_MIN_GAIN),
    Report(mentions.recruiter_distance, _MESSAGES, WATCH_LIST, rule=_RULE),
)
