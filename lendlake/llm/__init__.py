"""Operators that turn a text corpus into training data for language models."""

import sys

from pyspark import cloudpickle

from lendlake.llm.chat import ChatTemplate, format_conversations
from lendlake.llm.decontamination import find_leaks
from lendlake.llm.language import identify_languages, train_language_model
from lendlake.llm.licenses import scan_licenses
from lendlake.llm.mixing import Level, mix, plan_mix
from lendlake.llm.repeats import remove_repeats
from lendlake.llm.search import build_index, quantize, search
from lendlake.llm.sharding import assign_shards, write_shards
from lendlake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from lendlake.llm.toxicity import score_toxicity, train_toxicity_model

# Pickle this package by value so its code ships with the tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "ChatTemplate",
    "Level",
    "assign_shards",
    "build_index",
    "drop_near_duplicates",
    "find_leaks",
    "format_conversations",
    "identify_languages",
    "mix",
    "near_duplicate_groups",
    "plan_mix",
    "quantize",
    "remove_repeats",
    "scan_licenses",
    "score_toxicity",
    "search",
    "train_language_model",
    "train_toxicity_model",
    "write_shards",
]
