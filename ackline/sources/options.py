"""Option parsing and validation for the streaming sources."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from ackline.functions.envelope import ENVELOPE_SCHEMA

SLICED = "sliced"
PLAIN_SOURCE = "plain"

DEFAULT_MAX_MESSAGES = 1000
DEFAULT_NUM_PARTITIONS = 1

# Counts are ASCII digits with an optional plus sign, from 1 to the maximum signed 32-bit integer.
COUNT_PATTERN = r"\+?[0-9]+"
MAX_COUNT = 2**31 - 1

SUBSCRIPTION_NAME_FORMAT = "projects/%s/subscriptions/%s"
REQUIRED_OPTIONS = ("projectId", "subscriptionId", "jsonKey", "path")


@dataclass(frozen=True)
class SourceOptions:
    """Validated source options with defaults applied."""

    root: str
    subscription_name: str
    max_messages: int
    num_partitions: int | None
    consumer_id: str
    max_pulls: int | None
    end_position: int | None
    single_writer: bool
    columns: tuple[str, ...]


def parse_options(
    source: str, options: Mapping[str, object], default_root: str | None = None
) -> SourceOptions:
    """Parse and validate source options, raising a ValueError that names the invalid option.

    Keys are case-insensitive, None means unset and unknown keys are ignored. The plain source
    also ignores ``numPartitions``. ``path`` is optional when ``default_root`` is set.
    """
    if source not in (SLICED, PLAIN_SOURCE):
        raise ValueError(
            f"unknown source {source!r}: use {SLICED!r} or {PLAIN_SOURCE!r}"
        )
    opts = {key.lower(): value for key, value in options.items()}
    opts["path"] = opts.get("path") or default_root
    for key in REQUIRED_OPTIONS:
        if opts.get(key.lower()) is None:
            raise ValueError(f"the option {key} is required")
    max_messages = _parse_count(opts, "maxMessages") or DEFAULT_MAX_MESSAGES
    num_partitions = None
    if source == SLICED:
        num_partitions = _parse_count(opts, "numPartitions") or DEFAULT_NUM_PARTITIONS
        if num_partitions > max_messages:
            raise ValueError(
                f"numPartitions {num_partitions} exceeds maxMessages {max_messages}"
            )
    return SourceOptions(
        root=str(opts["path"]),
        subscription_name=SUBSCRIPTION_NAME_FORMAT
        % (opts["projectid"], opts["subscriptionid"]),
        max_messages=max_messages,
        num_partitions=num_partitions,
        consumer_id=str(opts.get("consumerid") or uuid.uuid4().hex),
        max_pulls=_parse_count(opts, "maxPulls"),
        end_position=_parse_position(opts.get("endposition")),
        single_writer=str(opts.get("singlewriter")).lower() == "true",
        columns=_parse_columns(opts.get("columns")),
    )


def get_subscription_options(subscription_name: str) -> dict[str, str]:
    """Parse a subscription name into the ``projectId`` and ``subscriptionId`` source options."""
    match = re.fullmatch(
        SUBSCRIPTION_NAME_FORMAT % ("(.*?)", "(.*)"), subscription_name
    )
    if match is None:
        expected = SUBSCRIPTION_NAME_FORMAT % ("<project>", "<name>")
        raise ValueError(f"{subscription_name!r} does not have the form {expected}")
    return {"projectId": match[1], "subscriptionId": match[2]}


def _parse_count(options: Mapping[str, object], key: str) -> int | None:
    if options.get(key.lower()) is None:
        return None
    text = str(options[key.lower()])
    if not (re.fullmatch(COUNT_PATTERN, text) and 1 <= int(text) <= MAX_COUNT):
        raise ValueError(
            f"{key} must be a whole number from 1 to {MAX_COUNT}, not {text!r}"
        )
    return int(text)


def _parse_position(value: object) -> int | None:
    if value is not None and not re.fullmatch(COUNT_PATTERN, str(value)):
        raise ValueError(f"endPosition must be a whole number, not {value!r}")
    return None if value is None else int(str(value))


def _parse_columns(value: object) -> tuple[str, ...]:
    valid_names = ENVELOPE_SCHEMA.fieldNames()
    names = (
        valid_names
        if value is None
        else [name.strip() for name in str(value).split(",")]
    )
    if not set(names) <= set(valid_names):
        raise ValueError(
            f"columns must list some of {', '.join(valid_names)}, not {value!r}"
        )
    return tuple(name for name in valid_names if name in names)
