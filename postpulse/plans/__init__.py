"""Jobs that compose sources, operators and sinks over a dataset folder."""

from .catalog import DEFAULT_KEYWORD, DEFAULT_TOPIC, TableSet, new_run_dir, work_root

__all__ = ["DEFAULT_KEYWORD", "DEFAULT_TOPIC", "TableSet", "new_run_dir", "work_root"]
