"""Message queue consumption, publishing and delivery audits on Spark."""

import sys

from pyspark import cloudpickle

from ackline.broker import Broker
from ackline.operators.handling import handle_messages
from ackline.operators.pulling import pull_once, rewind
from ackline.session import prepare_for_events, temporary_workspace
from ackline.sinks.publish import publish, publisher, text_messages
from ackline.sources.stored import read_backlog, read_topics
from ackline.sources.stream import read_stream, register_sources
from ackline.streaming.consumer import Consumer

__version__ = "0.2.0"

__all__ = [
    "Broker",
    "Consumer",
    "handle_messages",
    "prepare_for_events",
    "publish",
    "publisher",
    "pull_once",
    "read_backlog",
    "read_stream",
    "read_topics",
    "register_sources",
    "rewind",
    "temporary_workspace",
    "text_messages",
]

# Pickle this package by value: Spark plans Python streaming sources in a process that has
# access to neither the application's import path nor its --py-files.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
