"""Commands for training models, applying them and running plans."""

from argparse import Namespace

from pyspark.sql import SparkSession

from feedsift.cli import options
from feedsift.cli.inputs import ACCOUNT_LABELS, TWEET_LABELS, TWEETS
from feedsift.cli.options import command, option
from feedsift.files import join
from feedsift.models import automation, job_seekers, topics
from feedsift.models.convergence import ConvergenceCriteria
from feedsift.plans.catalog import all_plans
from feedsift.streaming.runner import append_stream, await_termination

_DEFAULT_CONVERGENCE = ConvergenceCriteria()
_TRAINING_OPTIONS = (
    TWEETS.options
    | option("--model", "a new folder for the model", required=True)
    | option("--output", "a new folder for the results", required=True)
    | option(
        "--tolerance",
        "the change at which a fit ends",
        type=float,
        default=_DEFAULT_CONVERGENCE.tolerance,
    )
    | option(
        "--max-steps",
        "the steps after which it gives up",
        type=int,
        default=_DEFAULT_CONVERGENCE.max_steps,
    )
)


@command(_TRAINING_OPTIONS, TWEET_LABELS.options)
def classify_job_seekers(spark: SparkSession, args: Namespace) -> None:
    """Train a job seeker classifier, save the model, and score every tweet."""
    tweets = TWEETS.value(spark, args)
    labels = TWEET_LABELS.value(spark, args)
    scored = job_seekers.classify_job_seekers(
        tweets, labels, args.model, _build_convergence(args)
    )
    scored.rows.write.parquet(args.output)


@command(
    options.SOURCE,
    option(
        "--model",
        "the folder of a model that classify-job-seekers saved",
        required=True,
    ),
    options.DATABASE,
    options.table_option("missed_job_seekers"),
    options.RULE,
    options.STREAM,
)
def missed_job_seekers(spark: SparkSession, args: Namespace) -> None:
    """Append streamed tweets that the job seeker model flags but the phrase rule misses."""
    messages = options.messages(spark, args)
    missed_tweets = job_seekers.missed_job_seekers(
        messages, args.model, options.rule(args)
    )
    await_termination(append_stream(missed_tweets, *options.stream_target(spark, args)))


@command(_TRAINING_OPTIONS, ACCOUNT_LABELS.options)
def classify_accounts(spark: SparkSession, args: Namespace) -> None:
    """Train a classifier to detect automated accounts, save the model, and score every author."""
    tweets = TWEETS.value(spark, args)
    labels = ACCOUNT_LABELS.value(spark, args)
    scored = automation.classify_accounts(
        tweets, labels, args.model, _build_convergence(args)
    )
    scored.rows.write.parquet(args.output)


@command(
    _TRAINING_OPTIONS,
    option("--topics", "the number of topics", type=int, default=8),
    option("--seed", "the seed of the starting points", type=int, default=0),
)
def discover_topics(spark: SparkSession, args: Namespace) -> None:
    """Fit and save a topic model, then write each tweet's topic and each topic's keywords."""
    tweets = TWEETS.value(spark, args)
    result = topics.discover_topics(
        tweets, args.model, args.topics, args.seed, _build_convergence(args)
    )
    result.tweets.write.parquet(join(args.output, "tweets"))
    result.telling_words.write.parquet(join(args.output, "words"))


@command(
    option("plan", "one of: %(choices)s", choices=sorted(all_plans()), metavar="PLAN"),
    option("--data-dir", "the folder of input tables", required=True),
    options.RESULT,
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run any job or report against a data directory without affecting live tables."""
    options.deliver(all_plans()[args.plan](spark, args.data_dir), args)


def _build_convergence(args: Namespace) -> ConvergenceCriteria:
    return ConvergenceCriteria(args.tolerance, args.max_steps)
