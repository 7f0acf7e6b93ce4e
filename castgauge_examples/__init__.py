"""Example plugin package that extends castgauge with custom metrics and forecasters."""

from castgauge.session import register_pickle_by_value

register_pickle_by_value(__name__)
