"""Query-plan texts submitted with results: splitting into lines and token profiles."""

from benchmart.plans.text import plan_lines, plan_token_profile

__all__ = ["plan_lines", "plan_token_profile"]
