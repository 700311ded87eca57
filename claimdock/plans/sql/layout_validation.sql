SELECT layout_id, feed_name, sheet, ord, problem FROM layout_problems
