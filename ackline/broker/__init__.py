"""Topic and subscription metadata. Handles only positions and file names, never message data."""

from ackline.broker.catalog import Broker
from ackline.broker.subscription import Pull, Subscription
from ackline.broker.topic import Segment, Topic

__all__ = ["Broker", "Pull", "Segment", "Subscription", "Topic"]
