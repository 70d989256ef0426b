"""Apply one corpus operator to a Parquet table: ``python -m martwright.llm COMMAND INPUT OUTPUT``."""

import argparse
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from martwright.llm import decontamination, mixing, quality, recipe, sharding
from martwright.llm.corpus import text_or_empty
from martwright.llm.exact_dedup import drop_exact_duplicates
from martwright.llm.repeated_spans import cut_repeats
from martwright.llm.secret_scan import redact_secrets
from martwright.llm.simhash import drop_near_duplicates
from martwright.llm.surrogates import replace_entities
from martwright.llm.url_filter import UrlRule, classify_urls
from martwright.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. The output directory must not exist yet, and can be used as the next command's input."""
    options = _build_parser().parse_args(argv)
    input_df = build_session(f"corpus {options.command}").read.parquet(options.input)
    options.job(input_df, options).write.partitionBy(*options.folders).parquet(
        options.output
    )


def _exact_dedup(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Deduplicate documents that are identical after whitespace normalisation."""
    return drop_exact_duplicates(docs)


def _near_dedup(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Deduplicate documents with similar SimHash fingerprints."""
    return drop_near_duplicates(docs, options.shingle_words, options.max_bits)


def _cut_repeats(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Remove long repeated substrings from the texts."""
    return cut_repeats(docs, options.bytes)


def _filter_quality(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Train a quality classifier on labelled documents and drop the documents it rejects."""
    labels = docs.sparkSession.read.parquet(options.labels)
    return quality.filter_accepted(
        docs, quality.fit_to_labels(quality.extract_features(docs), labels)
    )


def _judge_urls(pages: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Classify rows by URL and partition the output into verdict=allow and verdict=block."""
    parsed_rules = [
        (verdict, spec.partition("/"))
        for verdict in ("allow", "block")
        for spec in getattr(options, verdict)
    ]
    rules = [
        UrlRule(verdict, host.lower(), slash + path)
        for verdict, (host, slash, path) in parsed_rules
    ]
    examples = (
        pages.sparkSession.read.parquet(options.examples) if options.examples else None
    )
    return classify_urls(pages, rules, examples=examples)


def _replace_personal_data(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Replace names, addresses and numbers with keyed surrogates."""
    if not (key := Path(options.key_file).read_bytes()):
        raise ValueError(f"The key in {options.key_file} is empty")
    return replace_entities(docs, key)


def _redact_secrets(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Mask the credentials in the texts."""
    return redact_secrets(docs, options.mask)


def _decontaminate(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    benchmark = docs.sparkSession.read.parquet(options.benchmark)
    leaks = decontamination.find_leaks(docs, benchmark, part_words=options.part_words)
    return decontamination.drop_contaminated(docs, leaks)


def _mix(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Sample documents to match target mixture weights, with one row per document and epoch."""
    tokens = mixing.token_count(options.tokenizer) if options.tokenizer else None
    return mixing.sample_mixture(
        docs,
        options.level,
        total_tokens=options.tokens,
        max_epochs=options.max_epochs,
        tokens=tokens,
    )


def _shard(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Partition the output into balanced shards, keeping linked documents in the same shard."""
    links = (
        docs.sparkSession.read.parquet(options.links)
        if options.links
        else sharding.build_links(docs, text_or_empty())
    )
    return sharding.assign_shards(docs, links, options.shards).orderBy("shard", "slot")


def _parse_level(text: str) -> mixing.MixtureLevel:
    column, *entries = text.split(",")
    weights = (entry.rpartition("=") for entry in entries)
    return mixing.MixtureLevel(
        column, {value: float(weight) for value, _, weight in weights}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martwright.llm",
        description="Apply one corpus operator to a Parquet table.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable[..., DataFrame], folders: Sequence[str] = ()
    ) -> Callable[..., object]:
        """Register a subcommand and return its ``add_argument`` method. ``folders`` lists the partition columns."""
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help="Parquet file or folder")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job, folders=folders)
        return subparser.add_argument

    add_command("exact-dedup", _exact_dedup)

    add_option = add_command("near-dedup", _near_dedup)
    add_option(
        "--shingle-words",
        type=int,
        default=recipe.SHINGLE_WORDS,
        help="words that are hashed together",
    )
    add_option(
        "--max-bits",
        type=int,
        default=recipe.MAX_HAMMING_DISTANCE,
        help="bits in which near duplicates may differ",
    )

    add_option = add_command("cut-repeats", _cut_repeats)
    add_option(
        "--bytes",
        type=int,
        default=recipe.MIN_REPEAT_BYTES,
        help="least length of a string that is cut",
    )

    add_option = add_command("filter-quality", _filter_quality)
    add_option(
        "--labels", required=True, help="Parquet table of doc_id and quality, 0 or 1"
    )

    add_option = add_command("judge-urls", _judge_urls, folders=["verdict"])
    add_option(
        "--allow",
        action="append",
        default=[],
        metavar="HOST[/PATH]",
        help="a rule; may be repeated",
    )
    add_option(
        "--block",
        action="append",
        default=[],
        metavar="HOST[/PATH]",
        help="a rule; may be repeated",
    )
    add_option(
        "--examples",
        help="Parquet table of url and verdict, allow or block, to learn from",
    )

    add_option = add_command("replace-personal-data", _replace_personal_data)
    add_option(
        "--key-file", required=True, help="local file whose bytes are the secret key"
    )

    add_option = add_command("redact-secrets", _redact_secrets)
    add_option("--mask", default="<SECRET>", help="text that takes a secret's place")

    add_option = add_command("decontaminate", _decontaminate)
    add_option("--benchmark", required=True, help="Parquet table of item_id and text")
    add_option(
        "--part-words",
        type=int,
        default=200,
        help="longer items are cut into parts, any of which counts",
    )

    add_option = add_command("mix", _mix)
    add_option(
        "--level",
        type=_parse_level,
        action="append",
        required=True,
        help="such as lang,en=3,de=2; topmost first",
    )
    add_option("--tokens", type=int, required=True, help="size of the mixture")
    add_option(
        "--max-epochs", type=int, default=1, help="how often a document may be taken"
    )
    add_option(
        "--tokenizer", help="local tokenizer.json; without one, words are counted"
    )

    add_option = add_command("shard", _shard, folders=["shard"])
    add_option("--shards", type=int, default=recipe.NUM_SHARDS, help="number of shards")
    add_option(
        "--links",
        help="Parquet table of doc_id and other_id; without one, equal texts are linked",
    )
    return parser
