-- The header names that ingest picks, in order.
SELECT unnest(names) AS header_name, generate_subscripts(names, 1) AS column_no
FROM (
    SELECT ['Facility ID', 'Facility Name', 'Address', 'City/Town', 'State', 'ZIP Code',
            'County/Parish', 'Telephone Number', 'Condition', 'Measure ID', 'Measure Name',
            'Score', 'Sample', 'Footnote', 'Start Date', 'End Date'] AS names
)
