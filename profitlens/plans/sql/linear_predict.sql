{split}
SELECT row_id, actual, prediction FROM pred
