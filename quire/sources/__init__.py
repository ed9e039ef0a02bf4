"""Reading and writing datasets: tables, text, bytes and safe rewrites."""
