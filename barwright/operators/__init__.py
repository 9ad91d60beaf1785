"""DataFrame-to-DataFrame transformations.

Common DataFrame arguments:

- `files`: one row per candidate file, with `file_id`, `folder`, `file_name`, `source_file`.
- `lines`: one row per physical line, with `file_id`, `line_no` (from 1) and `raw_line` (bytes).
- `listings`: the `root` and `month_code` pairs that may be loaded.
- `validated_files`: `files` with the validation results from `admission.validate_files`.
- `bronze`: loaded rows as they were delivered, in the columns of `schemas.BRONZE_COLUMNS`.
- `bars`: the result of `cleaning.clean_bars`, or the stored silver table.

Clean bars are unique per contract and second and lie inside their contract's window. A
contract therefore has at most 70 trading days, and a day at most 86,400 bars (three times that
for a Monday with its weekend). This is why ordered computations partition by contract and day.
"""
