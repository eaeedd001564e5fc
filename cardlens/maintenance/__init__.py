"""Table maintenance jobs. Every job can be safely interrupted at any point and rerun."""
