"""Column-level building blocks: text templates, envelopes and audit lines."""
