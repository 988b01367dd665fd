"""Text corpus preprocessing operators for LLM training; see this package's README."""
