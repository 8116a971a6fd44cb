"""Intermediate results in the folder that all executors share."""

from meterbook.sources.shared import checkpointed, shared_folder, written

__all__ = ["checkpointed", "shared_folder", "written"]
