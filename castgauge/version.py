"""The library version, recorded in every evaluation summary."""

VERSION = "1.0.0"
