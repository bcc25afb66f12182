"""Readers for the monitor's inputs: the message log, word lists, tracked terms,
the older consumer's folders, reader offset commits and hand labels."""

from mentionlens.sources.tables import (
    read_lexicon_lines,
    read_message_log,
    read_metric_folder,
    read_post_archive,
    read_reader_commits,
    read_sentiment_labels,
    read_tracked_terms,
    read_word_list,
    table_path,
)

__all__ = [
    "read_lexicon_lines", "read_message_log", "read_metric_folder", "read_post_archive",
    "read_reader_commits", "read_sentiment_labels", "read_tracked_terms", "read_word_list", "table_path",
]
