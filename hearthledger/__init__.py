"""Household spending surveys on Spark: from raw level files to marts, audits and estimates."""

from hearthledger.method import STANDARD, Category, Method, RecallRules
from hearthledger.session import build_session
from hearthledger.survey import Survey

__all__ = ["STANDARD", "Category", "Method", "RecallRules", "Survey", "build_session"]
