"""Column-level helpers: form-field parsing, text folding, exact decimal arithmetic and scans."""
