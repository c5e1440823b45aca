"""Table schemas, raw text scans, report files and working folders."""
