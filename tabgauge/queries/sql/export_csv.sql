SELECT * REPLACE (
    nullif(instrument, '') AS instrument, nullif(habitat, '') AS habitat,
    nullif(colour, '') AS colour, nullif(colour_review, '') AS colour_review,
    nullif(plot_code, '') AS plot_code, nullif(unit, '') AS unit,
    nullif(legacy_code, '') AS legacy_code, nullif(note, '') AS note
)
FROM specimens
