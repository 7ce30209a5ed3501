"""Explainable payment-to-invoice reconciliation on Apache Spark."""

import sys

from pyspark import cloudpickle

from remitweave.ledger import Ledger, build_cases, build_report
from remitweave.rules import KeywordRule, Rules
from remitweave.session import build_session
from remitweave.sources.feeds import MissingColumnsError

__all__ = [
    "KeywordRule",
    "Ledger",
    "MissingColumnsError",
    "Rules",
    "build_cases",
    "build_report",
    "build_session",
]

# Pickle the few functions that run in Python workers by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
