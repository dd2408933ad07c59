"""The library's queries paired with their reference SQL, found by naming convention."""

from promptlens.plans import activity, experiments, followup, increment, insights, kpis, quality, sessions, users
from promptlens.streaming import rated_prompts

MODULES = [sessions, experiments, users, kpis, quality, activity, followup, increment, insights, rated_prompts]


def with_sql():
    out = {}
    for m in MODULES:
        for name in dir(m):
            if name.endswith("_SQL") and name.isupper():
                fn = getattr(m, name[:-4].lower(), None)
                if callable(fn):
                    out[name[:-4].lower()] = (fn, getattr(m, name))
    return out
