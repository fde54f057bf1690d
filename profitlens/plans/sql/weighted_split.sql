{split}
SELECT row_id, split FROM split
