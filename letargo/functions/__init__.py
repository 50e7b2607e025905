"""Column-level functions: text, dates, status, templates and MIME."""

from letargo.functions.dates import deadline_text, idle_days, parse_login
from letargo.functions.status import classify_status, manager_label
from letargo.functions.template import Template, load_template
from letargo.functions.text import html_escape, normalize_email, strip_space

__all__ = [
    "Template",
    "classify_status",
    "deadline_text",
    "html_escape",
    "idle_days",
    "load_template",
    "manager_label",
    "normalize_email",
    "parse_login",
    "strip_space",
]
