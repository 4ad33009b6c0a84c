-- Lines containing 'awesome', case-sensitively.
SELECT line_id, line FROM corpus_lines WHERE contains(line, 'awesome')
